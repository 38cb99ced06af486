"""Column expressions that render Markdown table rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = "N/A"

# Maximum cell widths in characters. Longer text is truncated without an ellipsis.
TITLE_WIDTH = 50
COMPANY_WIDTH = 25
PLACE_WIDTH = 30
LOCATIONS_WIDTH = 40

# Summary metric labels and column headers for the four table types.
STATISTIC_LABELS = {
    "total_jobs": "Total Positions",
    "internship_count": "Internships",
    "remote_count": "Remote-Friendly",
    "unique_companies": "Companies Hiring",
    "unique_countries": "Countries",
    "avg_applicants": "Avg. Applicants",
}
STATISTIC_COLUMNS = ("Metric", "Count")
COUNTRY_COLUMNS = ("Country", "Total Jobs", "Internships", "Remote")
COMPANY_COLUMNS = ("Company", "Open Positions", "Locations")
POSTING_COLUMNS = (
    "Title",
    "Company",
    "Location",
    "Posted",
    "Applicants",
    "Remote",
    "Link",
)

NO_POSTINGS = "*There are no postings to show.*"


def header(columns: Sequence[str]) -> str:
    """Render a table's header and separator rows."""
    return f"| {' | '.join(columns)} |\n|{'---|' * len(columns)}"


def posting_header(with_link: bool = True) -> str:
    """Render the header and separator rows of a postings table."""
    return header(POSTING_COLUMNS if with_link else POSTING_COLUMNS[:-1])


def statistic_rows() -> list[Column]:
    """Render one table row for each of the six summary metrics."""
    values = {name: F.col(name).cast("string") for name in STATISTIC_LABELS}
    average = F.col("avg_applicants")
    values["avg_applicants"] = F.when(average == 0, "0").otherwise(
        average.cast("decimal(11,1)").cast("string")
    )
    return [
        _row(F.lit(f"**{label}**"), values[name])
        for name, label in STATISTIC_LABELS.items()
    ]


def country_row() -> Column:
    """Render a table row of the country breakdown."""
    return _row(
        _format_cell(F.col("country")), "job_count", "internships", "remote_jobs"
    )


def company_row() -> Column:
    """Render a table row for a top company and its locations."""
    company_cell = F.concat(F.lit("**"), _format_cell(F.col("company")), F.lit("**"))
    return _row(
        company_cell,
        "job_count",
        _format_cell(F.nullif("locations", F.lit("")), LOCATIONS_WIDTH),
    )


def posting_row(with_link: bool = True) -> Column:
    """Render a table row for a posting."""
    location = F.concat_ws(
        ", ",
        *(F.coalesce(col_name, F.lit(MISSING)) for col_name in ("city", "country")),
    )
    cells = [
        _format_cell(F.col("title"), TITLE_WIDTH),
        _format_cell(F.col("company"), COMPANY_WIDTH),
        _format_cell(location, PLACE_WIDTH),
        F.coalesce(F.to_date("posted_date").cast("string"), F.lit(MISSING)),
        _format_cell(F.nullif("applicant_count", F.lit(""))),
        F.when(F.col("is_remote"), "Yes").otherwise("No"),
    ]
    if with_link:
        cells.append(
            _format_cell(
                F.concat(F.lit("[Apply]("), F.nullif("url", F.lit("")), F.lit(")"))
            )
        )
    return _row(*cells)


def listing(
    postings_df: DataFrame, order_by: Sequence[Column | str], with_link: bool = True
) -> DataFrame:
    """Render postings as a sorted table, one ``line`` per row, or a single placeholder line if there are none."""
    header_text = F.when(F.count("*") > 0, posting_header(with_link)).otherwise(
        NO_POSTINGS
    )
    header_df = postings_df.limit(1).agg(header_text.alias("text"))
    header_df = header_df.select(
        F.posexplode(F.split("text", "\n")).alias("_part", "line")
    )
    body_df = postings_df.withColumns(
        {"_part": F.lit(2), "line": posting_row(with_link)}
    )
    return (
        body_df.unionByName(header_df, allowMissingColumns=True)
        .orderBy("_part", *order_by)
        .select("line")
    )


def _format_cell(text: Column, width: int | None = None) -> Column:
    """Format text as a table cell, truncating before escaping so that escape sequences are never split."""
    if width is not None:
        text = F.substring(text, 1, width)
    for character, replacement in {"|": "\\|", "\r": " ", "\n": " "}.items():
        text = F.replace(text, F.lit(character), F.lit(replacement))
    return F.coalesce(text, F.lit(MISSING))


def _row(*cells: Column | str) -> Column:
    return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
