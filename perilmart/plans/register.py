"""The raw event register: typing, cleaning, quality checks and per-row
derivations (places, dates, keywords, payments).

Everything here is a narrow, row-parallel projection of the register except
the quality report (one partial aggregate, a single-row result) and the
duplicate finder (a grouping on a compact content fingerprint).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.dates import date_attributes, date_cell, is_blank
from ..functions.keywords import leading_keywords, longest_keywords
from ..functions.money import add_present
from ..functions.places import alias_rules, parse_place_clean, parse_place_compat, place_cell
from ..operators.keys import spread
from ..session import job_dir
from ..sources.tables import province_aliases, raw_register

TYPED_COLUMNS = ["source_row_id", *S.REGISTER_DATA_COLUMNS, "received_at"]


def type_register(raw: DataFrame) -> DataFrame:
    """Type every register cell; cells of the wrong kind become null.

    Dates become ``date`` (see :func:`date_cell`), a digits-only place becomes
    null, and all other columns keep their values unchanged.
    """
    return raw.select(
        "source_row_id",
        *S.TAXONOMY_COLUMNS,
        place_cell(F.col("place")).alias("place"),
        date_cell(F.col("start_date")).alias("start_date"),
        date_cell(F.col("end_date")).alias("end_date"),
        "comments",
        *S.MEASURE_COLUMNS,
        "magnitude",
        "utility_people_affected",
        *S.AMOUNT_COLUMNS,
        "received_at",
    )


def blank_row(df: DataFrame) -> Column:
    """All 19 data columns null."""
    cond = F.lit(True)
    for c in S.REGISTER_DATA_COLUMNS:
        cond = cond & F.col(c).isNull()
    return cond


def note_row(df: DataFrame, column: str = "event_category", prefix: str = "Note:") -> Column:
    """A stray note paragraph loaded as a category (case-sensitive prefix)."""
    return F.coalesce(F.col(column).startswith(prefix), F.lit(False))


def quarantine_reason(df: DataFrame) -> Column:
    return F.when(blank_row(df), F.lit("blank")).when(note_row(df), F.lit("note"))


def split_register(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantine), both typed: blank and note rows are set aside with a reason.

    Rows are judged as they arrived: one whose only cell cannot be read, such as
    a start date of ``unknown``, is not blank and stays. Kept and quarantined
    rows together are the whole input. Both are lazy filters of one scan.
    """
    reason = quarantine_reason(raw)
    # Typing leaves the category as it is, so notes are still told from blank rows.
    aside = type_register(raw.filter(reason.isNotNull()))
    return type_register(raw.filter(reason.isNull())), aside.withColumn("reason", quarantine_reason(aside))


def clean_register(raw: DataFrame) -> DataFrame:
    return split_register(raw)[0]


def read_typed_register(spark: SparkSession, root: str) -> DataFrame:
    return type_register(raw_register(spark, root))


def read_clean_register(spark: SparkSession, root: str) -> DataFrame:
    return clean_register(raw_register(spark, root))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per register column: rows, null cells, blank text cells and invalid cells.

    One pass: a single global aggregate of conditional counts, then unpivoted
    into one row per column.
    """
    text_columns = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in raw.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if f.name in text_columns:
            blank = is_blank(c)
            aggs.append(F.count_if(blank).alias(f"{f.name}__blanks"))
            if f.name in ("start_date", "end_date"):
                invalid = c.isNotNull() & ~blank & date_cell(c).isNull()
            elif f.name == "place":
                invalid = c.isNotNull() & place_cell(c).isNull()
            else:
                invalid = F.lit(False)
            aggs.append(F.count_if(invalid).alias(f"{f.name}__invalid"))
    totals = raw.agg(*aggs)
    rows = []
    for f in raw.schema.fields:
        zero = F.lit(0).cast("bigint")
        blanks = F.col(f"{f.name}__blanks") if f.name in text_columns else zero
        invalid = F.col(f"{f.name}__invalid") if f.name in text_columns else zero
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"{f.name}__nulls").alias("nulls"),
                blanks.alias("blanks"),
                invalid.alias("invalid"),
            )
        )
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def content_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's 19 data values, identifying its content.

    The values are serialised as JSON (field names kept, nulls omitted, text
    escaped), which is injective, so two rows share a digest exactly when
    their contents are equal, up to a SHA-256 collision. A duplicate search
    then shuffles one narrow column whatever the comment length.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in S.REGISTER_DATA_COLUMNS])), 256)


def duplicate_rows(raw_clean: DataFrame) -> DataFrame:
    """Rows whose 19 data values repeat a row with a smaller source_row_id.

    Group sizes come from a partial aggregate on the digest (hot contents
    collapse map-side); only digests with copies are joined back to rows.
    """
    keyed = raw_clean.select("source_row_id", content_digest(raw_clean).alias("digest"))
    groups = (
        keyed.groupBy("digest")
        .agg(F.min("source_row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        keyed.join(groups, "digest", "inner")
        .filter(F.col("source_row_id") > F.col("first_row_id"))
        .select("source_row_id", "first_row_id", "copies")
    )


def late_reports(typed_clean: DataFrame, days: int = 365) -> DataFrame:
    """Rows received more than ``days`` days after midnight of the event date
    (end date, else start date)."""
    event_date = F.coalesce("end_date", "start_date")
    limit = F.date_add(event_date, days).cast("timestamp_ntz")
    return typed_clean.filter(event_date.isNotNull() & (F.col("received_at") > limit)).select(
        "source_row_id",
        event_date.alias("event_date"),
        "received_at",
        F.datediff(F.to_date("received_at"), event_date).cast("int").alias("days_late"),
    )


def event_duration_by_type(typed_clean: DataFrame) -> DataFrame:
    """Events, mean and longest duration in whole days, per event type."""
    days = F.datediff("end_date", "start_date")
    valid = typed_clean.filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    )
    return valid.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def loss_development(typed_clean: DataFrame) -> DataFrame:
    """How the known events, deaths and costs of each event year grew with the years in which they became known.

    Rows of equal content report one event, known since the first of them came in.
    """
    events = typed_clean.filter(F.col("start_date").isNotNull()).select(
        content_digest(typed_clean).alias("digest"), F.year("start_date").alias("event_year"), "fatalities", "estimated_total_cost", "received_at"
    )
    known = events.groupBy("digest", "event_year", "fatalities", "estimated_total_cost").agg(F.year(F.min("received_at")).alias("known_year"))
    yearly = known.groupBy("event_year", "known_year").agg(
        F.count(F.lit(1)).alias("new_events"), F.sum("fatalities").alias("fatalities"), F.sum("estimated_total_cost").alias("estimated_total_cost")
    )
    so_far = Window.partitionBy("event_year").orderBy("known_year")
    return yearly.select(
        "event_year", "known_year", "new_events",
        F.sum("new_events").over(so_far).alias("events"),
        F.sum("fatalities").over(so_far).alias("fatalities"),
        F.sum("estimated_total_cost").over(so_far).cast("decimal(28,2)").alias("estimated_total_cost"),
    )


def parsed_places(typed: DataFrame, rules: dict[str, str], clean: bool = False) -> DataFrame:
    parse = parse_place_clean if clean else parse_place_compat
    return typed.select("source_row_id", parse(F.col("place"), rules).alias("p")).select(
        "source_row_id", "p.city", "p.province", "p.country", "p.canada"
    )


def date_parts(typed: DataFrame, june_is_summer: bool = False) -> DataFrame:
    """One row per register row and role (start, end) with calendar attributes."""
    roles = F.array(
        F.struct(F.lit("start").alias("role"), F.col("start_date").alias("event_date")),
        F.struct(F.lit("end").alias("role"), F.col("end_date").alias("event_date")),
    )
    stacked = typed.select("source_row_id", F.inline(roles))
    attrs = date_attributes(F.col("event_date"), june_is_summer)
    return stacked.select("source_row_id", "role", "event_date", *[v.alias(k) for k, v in attrs.items()])


def keywords(typed: DataFrame, leading: bool = False) -> DataFrame:
    pick = leading_keywords if leading else longest_keywords
    return typed.select("source_row_id", *pick(F.col("comments")))


def merged_provincial_payments(typed: DataFrame) -> DataFrame:
    return typed.select(
        "source_row_id",
        add_present(F.col("provincial_dfaa_payments"), F.col("provincial_department_payments"))
        .cast("decimal(19,2)")
        .alias("provincial_payments"),
    )


# Jobs over a warehouse folder: (spark, folder) -> DataFrame.


def read_register(spark: SparkSession, root: str) -> DataFrame:
    return read_typed_register(spark, root)


def clean_register_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed register rows; those set aside are written as table ``quarantine`` of the job's folder."""
    clean, quarantine = split_register(raw_register(spark, root))
    quarantine.write.parquet(f"{job_dir(spark, 'clean-register')}/quarantine")
    return clean


def register_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(raw_register(spark, root))


def duplicate_register_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_register(spark, root)
    return duplicate_rows(raw.filter(quarantine_reason(raw).isNull()))


def late_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return late_reports(read_clean_register(spark, root))


def event_duration_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return event_duration_by_type(read_clean_register(spark, root))


def loss_development_job(spark: SparkSession, root: str) -> DataFrame:
    return loss_development(read_clean_register(spark, root))


def parse_place(spark: SparkSession, root: str) -> DataFrame:
    rules = alias_rules(province_aliases(spark, root), later_rule_wins=True)
    return parsed_places(read_typed_register(spark, root), rules)


def parse_place_clean_job(spark: SparkSession, root: str) -> DataFrame:
    rules = alias_rules(province_aliases(spark, root), later_rule_wins=False)
    return parsed_places(read_typed_register(spark, root), rules, clean=True)


def date_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return date_parts(read_typed_register(spark, root))


def date_parts_clean(spark: SparkSession, root: str) -> DataFrame:
    return date_parts(read_typed_register(spark, root), june_is_summer=True)


def longest_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    return keywords(type_register(spread(raw_register(spark, root))))


def leading_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    return keywords(read_typed_register(spark, root), leading=True)


def merged_provincial_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return merged_provincial_payments(read_typed_register(spark, root))


# Reference SQL (DuckDB dialect) over the warehouse tables, used by the tests.

_SPACE = r"[\s\x{00A0}\x{0085}\x{000B}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TRIMMED = "regexp_replace(COLUMN, '^" + _SPACE + "+|" + _SPACE + "+$', '', 'g')"
_DATE_CELL = (
    "CASE WHEN regexp_full_match(" + _TRIMMED + ", '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
    "THEN CAST(try_strptime(substr(" + _TRIMMED + ", 1, 10), '%Y-%m-%d') AS DATE) END"
)
_CLEAN_ROWS = (
    "NOT (" + " AND ".join(f"{c} IS NULL" for c in S.REGISTER_DATA_COLUMNS) + ") "
    "AND NOT coalesce(starts_with(event_category, 'Note:'), false)"
)
_TYPED_DATES = (
    "SELECT source_row_id, event_type, received_at, "
    + _DATE_CELL.replace("COLUMN", "start_date")
    + " AS start_date, "
    + _DATE_CELL.replace("COLUMN", "end_date")
    + " AS end_date FROM event_register WHERE "
    + _CLEAN_ROWS
)

LATE_REPORTS_SQL = f"""
SELECT source_row_id, coalesce(end_date, start_date) AS event_date, received_at,
       CAST(date_diff('day', coalesce(end_date, start_date), CAST(received_at AS DATE)) AS INTEGER) AS days_late
FROM ({_TYPED_DATES})
WHERE coalesce(end_date, start_date) IS NOT NULL
  AND received_at > CAST(coalesce(end_date, start_date) + INTERVAL 365 DAY AS TIMESTAMP)
"""

EVENT_DURATION_BY_TYPE_SQL = f"""
SELECT event_type, COUNT(*) AS events, AVG(date_diff('day', start_date, end_date)) AS avg_days,
       CAST(MAX(date_diff('day', start_date, end_date)) AS INTEGER) AS max_days
FROM ({_TYPED_DATES})
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
GROUP BY event_type
"""

_CONTENT = ", ".join(S.REGISTER_DATA_COLUMNS)
_TYPED_CONTENT = ", ".join(
    f"{_DATE_CELL.replace('COLUMN', c)} AS {c}" if c.endswith("_date")
    else f"CASE WHEN NOT regexp_full_match({_TRIMMED.replace('COLUMN', c)}, '[0-9]+') THEN {c} END AS {c}" if c == "place"
    else c
    for c in S.REGISTER_DATA_COLUMNS
)
LOSS_DEVELOPMENT_SQL = f"""
WITH typed AS (SELECT {_TYPED_CONTENT}, received_at FROM event_register WHERE {_CLEAN_ROWS}),
events AS (
  SELECT year(start_date) AS event_year, year(min(received_at)) AS known_year, fatalities, estimated_total_cost
  FROM typed WHERE start_date IS NOT NULL GROUP BY {_CONTENT}
),
yearly AS (SELECT DISTINCT event_year, known_year FROM events)
SELECT y.event_year, y.known_year, COUNT(*) FILTER (WHERE e.known_year = y.known_year) AS new_events, COUNT(*) AS events,
       SUM(fatalities) AS fatalities, CAST(SUM(estimated_total_cost) AS DECIMAL(28,2)) AS estimated_total_cost
FROM yearly y JOIN events e ON e.event_year = y.event_year AND e.known_year <= y.known_year
GROUP BY y.event_year, y.known_year
"""

MERGED_PROVINCIAL_PAYMENTS_SQL = """
SELECT source_row_id,
       CAST(coalesce(provincial_dfaa_payments + provincial_department_payments,
                     provincial_dfaa_payments, provincial_department_payments) AS DECIMAL(19,2)) AS provincial_payments
FROM event_register
"""
