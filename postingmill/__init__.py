"""Job-posting ingestion, cleaning, analytics and reporting on Apache Spark."""
