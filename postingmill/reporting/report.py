"""Build, write and read the Markdown report.

Each line carries its own sort keys: ``block``, then ``weight`` and ``name`` descending, then ``step``.
A single range-partitioned sort orders the whole document without collecting it into one task.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions.fields import LOW_COMPETITION_LIMIT
from postingmill.functions.times import epoch_micros
from postingmill.market import counts, listings
from postingmill.operators import ordered
from postingmill.reporting import markdown
from postingmill.sources.documents import read_document, write_document
from postingmill.workspace import materialize

# Section headings, in report order.
HEADINGS = {
    "statistics": "## Quick Statistics",
    "countries": "## Opportunities by Country",
    "companies": "## Top Hiring Companies",
    "internships": "## Internship Positions",
    "low_competition": "## Hidden Gems (Low Competition)",
    "recent": "## All Recent Opportunities",
}
INTERNSHIP_COUNT_LINE = "Found **%s internship positions**:"


@dataclass(frozen=True)
class ReportOptions:
    """Options for the report's header text, row limits and applicant count handling.

    ``counts_as_text`` averages and ranks applicant counts the way a loosely typed database does, for
    comparison with legacy reports.
    """

    title: str = "Internships in Product Management and Technical Sales"
    introduction: str = (
        "Current internships and entry-level jobs, as found by the latest fetch."
    )
    updated_at: datetime = field(default_factory=datetime.now)
    max_applicants: int = LOW_COMPETITION_LIMIT
    with_links: bool = True
    counts_as_text: bool = False
    top_companies: int = counts.TOP_COMPANIES
    newest_postings: int = listings.NEWEST_LISTING_LIMIT


def write_report(
    jobs: DataFrame, path: str, options: ReportOptions | None = None
) -> str:
    """Overwrite the report for ``jobs`` and return its path. Concatenate the part files to get the document."""
    options = options or ReportOptions()
    write_document(
        sort_report_lines(
            build_report_lines(jobs, compute_report_metrics(jobs, options), options)
        ),
        path,
    )
    return path


def compute_report_metrics(
    jobs: DataFrame, options: ReportOptions, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the summary statistics and other metrics needed to render the report template."""
    is_low_competition = listings.is_low_competition(
        options.max_applicants, options.counts_as_text
    )
    metrics = counts.summary_stats(
        jobs, by, also=[F.count_if(is_low_competition).alias("low_competition_count")]
    )
    if options.counts_as_text:
        metrics = metrics.withColumn("avg_applicants", F.col("avg_applicants_raw"))
    return metrics.drop("avg_applicants_raw")


def build_report_lines(
    jobs: DataFrame, metrics: DataFrame, options: ReportOptions, by: Sequence[str] = ()
) -> DataFrame:
    """Build the unsorted lines of one report per row of ``metrics``, keyed by the ``by`` columns."""
    rankings = ranking_lines(jobs, options.top_companies, by)
    return _union(
        [
            _build_template_lines(metrics, options, by),
            rankings,
            listing_lines(jobs, options, by),
        ]
    )


def sort_report_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort lines by report key, then in document order."""
    return lines.orderBy(
        *by, "block", F.desc_nulls_last("weight"), F.desc_nulls_last("name"), "step"
    )


def statistic_lines(metrics: DataFrame) -> DataFrame:
    """Build the data rows of the statistics table."""
    rows = metrics.select(
        F.posexplode(F.array(*markdown.statistic_rows())).alias("index", "text")
    )
    return _build_table_rows(rows, "statistics", F.col("text"), (), step=F.col("index"))


def ranking_lines(
    jobs: DataFrame, top_companies: int = counts.TOP_COMPANIES, by: Sequence[str] = ()
) -> DataFrame:
    """Build the data rows of the country and company tables in a single scan of ``jobs``."""
    city_totals = materialize(counts.company_city_totals(jobs, [*by, "country"]))
    sums = (
        F.sum(name).alias(name) for name in ("job_count", "internships", "remote_jobs")
    )
    countries = city_totals.groupBy(*by, "country").agg(*sums)
    companies = counts.top_companies_from_totals(
        city_totals, top_companies, by, markdown.LOCATIONS_WIDTH
    )
    job_count = F.col("job_count")
    return _union(
        [
            _build_table_rows(
                countries,
                "countries",
                markdown.country_row(),
                by,
                weight=job_count,
                name=F.col("country"),
            ),
            _build_table_rows(
                companies,
                "companies",
                markdown.company_row(),
                by,
                weight=job_count,
                name=F.col("company"),
            ),
        ]
    )


def listing_lines(
    jobs: DataFrame, options: ReportOptions, by: Sequence[str] = ()
) -> DataFrame:
    """Build the data rows of the internship, low-competition and recent listings."""
    line = markdown.posting_row(options.with_links)
    as_text = options.counts_as_text
    posted_micros = epoch_micros(F.col("posted_date"))
    low_competition_jobs = listings.low_competition(
        jobs, options.max_applicants, as_text=as_text, by=by
    )
    recent_jobs = listings.newest(jobs, options.newest_postings, as_text=as_text, by=by)
    return _union(
        [
            _build_table_rows(
                jobs.filter("is_internship"),
                "internships",
                line,
                by,
                weight=posted_micros,
                step=F.col("ingest_seq"),
            ),
            _build_table_rows(
                low_competition_jobs,
                "low_competition",
                line,
                by,
                step=F.col("position"),
            ),
            _build_table_rows(recent_jobs, "recent", line, by, step=F.col("position")),
        ]
    )


def read_outline(spark: SparkSession, path: str) -> DataFrame:
    """Read a report's headings, internship count line and data rows, with their 1-based ``position``.

    ``section`` is populated for data rows only.
    """
    line = F.col("line")
    table_columns = (
        markdown.STATISTIC_COLUMNS,
        markdown.COUNTRY_COLUMNS,
        markdown.COMPANY_COLUMNS,
    )
    headers = [
        *map(markdown.header, table_columns),
        markdown.posting_header(True),
        markdown.posting_header(False),
    ]
    is_data = line.startswith("| ") & ~line.isin(
        [header.splitlines()[0] for header in headers]
    )
    is_heading = line.isin(*HEADINGS.values())
    heading_section = F.coalesce(
        *(F.when(line == heading, section) for section, heading in HEADINGS.items())
    )

    outline = read_document(spark, path).filter(
        is_data | is_heading | line.like(INTERNSHIP_COUNT_LINE % "%")
    )
    numbered = ordered.with_partitioned_window_measures(
        outline,
        "part",
        ["index"],
        earlier=ordered.count_before(),
        under=ordered.last_before(heading_section),
    )
    return numbered.select(
        (F.col("earlier") + 1).alias("position"),
        F.when(is_data, F.col("under")).alias("section"),
        "line",
    )


def _section_block_index(section: str) -> int:
    """Return the block index of a section's data rows. The adjacent blocks hold its header and footer."""
    return 3 * list(HEADINGS).index(section) + 2


def _build_table_rows(
    df: DataFrame, section: str, line: Column, by: Sequence[str], **sort_keys: Column
) -> DataFrame:
    return _build_lines(
        df, by, F.lit(section), F.lit(_section_block_index(section)), line, **sort_keys
    )


def _build_lines(
    df: DataFrame,
    by: Sequence[str],
    section: Column,
    block: Column,
    line: Column,
    **sort_keys: Column,
) -> DataFrame:
    key_types = {"weight": "long", "name": "string", "step": "long"}
    keys = [
        sort_keys.get(key, F.lit(None)).cast(data_type).alias(key)
        for key, data_type in key_types.items()
    ]
    return df.select(
        *by,
        section.cast("string").alias("section"),
        block.alias("block"),
        *keys,
        line.alias("line"),
    )


def _build_template_lines(
    metrics: DataFrame, options: ReportOptions, by: Sequence[str]
) -> DataFrame:
    """Render each report's prose, headers, placeholders and statistics from its row of ``metrics``."""
    posting_header = markdown.posting_header(options.with_links)
    has_rows = dict.fromkeys(HEADINGS, F.col("total_jobs") > 0) | {
        "internships": F.col("internship_count") > 0,
        "low_competition": F.col("low_competition_count") > 0,
    }
    count_line = F.format_string(INTERNSHIP_COUNT_LINE, "internship_count")
    section_intros = {
        "statistics": [
            markdown.header(markdown.STATISTIC_COLUMNS),
            *markdown.statistic_rows(),
        ],
        "countries": [
            F.when(has_rows["countries"], markdown.header(markdown.COUNTRY_COLUMNS))
        ],
        "companies": [
            F.when(has_rows["companies"], markdown.header(markdown.COMPANY_COLUMNS))
        ],
        "internships": [
            F.when(
                has_rows["internships"], _text(count_line, "", posting_header)
            ).otherwise(
                "*No posting is marked as an internship. See the recent postings below.*"
            )
        ],
        "low_competition": [
            f"Postings with at most {options.max_applicants} applicants so far:",
            "",
            F.when(has_rows["low_competition"], posting_header).otherwise(
                "*No posting is known to have so few.*"
            ),
        ],
        "recent": [
            "The newest postings of any kind:",
            "",
            F.when(has_rows["recent"], posting_header).otherwise(markdown.NO_POSTINGS),
        ],
    }
    updated_line = f"> Last updated: {options.updated_at:%Y-%m-%d %H:%M}"
    block_texts = {
        0: _text(f"# {options.title}", "", updated_line, "", options.introduction, "")
    }
    for section, intro in section_intros.items():
        block_texts[_section_block_index(section) - 1] = _text(
            "---", "", HEADINGS[section], "", *intro
        )
        block_texts[_section_block_index(section) + 1] = F.lit("")

    block_map = F.create_map(
        *(
            column
            for block, text in block_texts.items()
            for column in (F.lit(block), text)
        )
    )
    blocks = metrics.select(*by, F.explode(block_map).alias("block", "text"))
    rows = blocks.select(
        *by, "block", F.posexplode(F.split("text", "\n")).alias("index", "text")
    )
    return _build_lines(
        rows, by, F.lit(None), F.col("block"), F.col("text"), step=F.col("index")
    )


def _text(*lines: Column | str) -> Column:
    """Concatenate lines with newlines, skipping nulls."""
    return F.concat_ws("\n", *map(F.lit, lines))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
