"""The Silver quality gate as aggregates.

Every measure comes out of one global aggregate over the table, so only a
single row of counts ever reaches the Spark driver, whatever the table size.
NaN counts as missing, like a null, in the null-ratio and not-null checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.session import new_run_dir

MIN_ROWS = 1
MAX_NULL_RATIO = 0.05
NAMED_CASES = 20

# Column checks of the gate: (column, check name, expected type).
EXPECTED_TYPES = [
    ("meter_id", T.StringType()),
    ("building", T.StringType()),
    ("consumption_kwh", T.DoubleType()),
]


class QualityGateError(RuntimeError):
    """A blocking quality check failed; the message names it and its cases."""


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _check_failures(df: DataFrame) -> list[tuple[str, str, Column, Column]]:
    """(column, check, fails, failure_case) for each value check on Silver."""
    mid, bld, kwh = F.col("meter_id"), F.col("building"), F.col("consumption_kwh")
    kwh_missing = kwh.isNull() | F.isnan(kwh)
    return [
        ("meter_id", "not_null", mid.isNull(), F.lit(None).cast("string")),
        ("meter_id", "min_length_1", mid.isNotNull() & (F.length(mid) < 1), mid),
        ("building", "not_null", bld.isNull(), F.lit(None).cast("string")),
        ("consumption_kwh", "not_null", kwh_missing, F.lit(None).cast("string")),
        ("consumption_kwh", "greater_than_0", ~kwh_missing & (kwh <= 0), plain_decimal(kwh)),
    ]


def plain_decimal(x: Column) -> Column:
    """Shortest round-trip text of a double in plain notation ('-3.25', '0.0')."""
    shortest = x.cast("string")
    mantissa, power = F.split_part(shortest, F.lit("E"), F.lit(1)), F.split_part(shortest, F.lit("E"), F.lit(2)).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.0$", ""), "[-.]", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substr(digits, power + 2)
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    sign = F.when(x < 0, "-").otherwise("")
    return (
        F.when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(~shortest.rlike("E"), shortest)
        .otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))
    )


def schema_problems(df: DataFrame) -> list[str]:
    """Columns that are absent or not of the declared type (metadata only)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return [name for name, t in EXPECTED_TYPES if name not in fields or fields[name] != t]


def conforming(df: DataFrame) -> DataFrame:
    """The table with every declared column in its declared type, null where it has none."""
    types, problems = dict(EXPECTED_TYPES), schema_problems(df)
    return df.withColumns({
        c: (F.col(c).try_cast(types[c]) if c in df.columns and isinstance(df.schema[c].dataType, T.AtomicType) else F.lit(None).cast(types[c]))
        for c in problems
    }) if problems else df


def counted_measures(df: DataFrame) -> list[Column]:
    """Aggregates for rows, missing values per column and check failures; those of parts of a table add up.

    They are to be computed over ``conforming(df)``.
    A declared column that is absent or mistyped fails the column checks once;
    its values are not checked further.
    """
    problems, checked = schema_problems(df), conforming(df)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"missing_{i}") for i, c in enumerate(df.columns)]
    return aggs + [F.count_if(fails & F.lit(column not in problems)).alias(f"fail_{i}") for i, (column, _, fails, _) in enumerate(_check_failures(checked))]


def _id_measures() -> list[Column]:
    return [F.count_distinct("meter_id").alias("distinct_ids"), F.max(F.col("meter_id").isNull().cast("int")).alias("has_null_id")]


def measures(df: DataFrame) -> DataFrame:
    """One row: rows, per-column missing counts, check failures, distinct ids."""
    return conforming(df).agg(*counted_measures(df), *_id_measures())


def merged_measures(parts: DataFrame) -> DataFrame:
    """The row of :func:`measures` for a table, from its :func:`counted_measures` by ``meter_id`` and any other keys."""
    counts = [c for c in parts.columns if c == "rows" or c.startswith(("missing_", "fail_"))]
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], *_id_measures())


def _worst(cols: list[str]) -> tuple[Column, Column]:
    """Largest missing share and the first column holding it."""
    shares = [
        F.when(F.col("rows") > 0, F.col(f"missing_{i}") / F.col("rows")).otherwise(F.lit(0.0))
        for i in range(len(cols))
    ]
    worst = F.greatest(*shares) if len(shares) > 1 else shares[0]
    first = F.lit(None).cast("string")
    for i in reversed(range(len(cols))):
        first = F.when(shares[i] == worst, F.lit(cols[i])).otherwise(first)
    return worst, F.when(F.col("rows") > 0, first)


def _summary(df: DataFrame, min_rows: int, max_null_ratio: float, measured: DataFrame | None = None) -> DataFrame:
    cols = df.columns
    checks = _check_failures(conforming(df))
    worst, worst_col = _worst(cols)
    failures = sum((F.col(f"fail_{i}") for i in range(len(checks))), F.lit(len(schema_problems(df))).cast("long"))
    dupes = F.col("rows") - F.col("distinct_ids") - F.coalesce(F.col("has_null_id"), F.lit(0))
    return (measures(df) if measured is None else measured).select(
        F.col("rows").alias("row_count"),
        F.lit(min_rows).cast("long").alias("min_rows"),
        worst.alias("max_null_ratio"),
        worst_col.alias("worst_column"),
        F.lit(max_null_ratio).alias("null_limit"),
        failures.alias("failures"),
        dupes.alias("duplicate_meter_ids"),
    )


def quality_gate(df: DataFrame, min_rows: int = MIN_ROWS, max_null_ratio: float = MAX_NULL_RATIO, measured: DataFrame | None = None) -> DataFrame:
    """One row: passed, first failing check, and the measures behind it.

    With ``measured``, the merged measures of ``df``, its rows are not read.
    """
    s = _summary(df, min_rows, max_null_ratio, measured)
    row_ok = F.col("row_count") >= F.col("min_rows")
    null_ok = F.col("max_null_ratio") <= F.col("null_limit")
    cols_ok = F.col("failures") == 0
    failed = (
        F.when(~row_ok, F.lit("row_count"))
        .when(~null_ok, F.lit("null_ratio"))
        .when(~cols_ok, F.lit("column_checks"))
    )
    return s.select(
        failed.isNull().alias("passed"),
        failed.alias("failed_check"),
        "row_count", "max_null_ratio", "failures", "duplicate_meter_ids",
    )


def gate_report(df: DataFrame, min_rows: int = MIN_ROWS, max_null_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """Every check with value, threshold, outcome and whether it blocks."""
    s = _summary(df, min_rows, max_null_ratio)

    def row(name: str, value: Column, threshold: float, passed: Column, blocking: bool) -> Column:
        return F.struct(
            F.lit(name).alias("check"), value.cast("double").alias("value"),
            F.lit(float(threshold)).alias("threshold"), passed.alias("passed"),
            F.lit(blocking).alias("blocking"))

    return s.select(F.inline(F.array(
        row("row_count", F.col("row_count"), min_rows, F.col("row_count") >= min_rows, True),
        row("null_ratio", F.col("max_null_ratio"), max_null_ratio, F.col("max_null_ratio") <= max_null_ratio, True),
        row("column_checks", F.col("failures"), 0, F.col("failures") <= 0, True),
        row("duplicate_keys", F.col("duplicate_meter_ids"), 0, F.col("duplicate_meter_ids") <= 0, False),
    )))


def check_row_count(df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """One row: row count, the minimum, and whether it is met."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(min_rows).cast("long").alias("min_rows"),
        (F.col("row_count") >= min_rows).alias("passed"))


def check_null_ratio(df: DataFrame, max_null_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """One row: the worst column, its missing share, the limit and the outcome."""
    s = _summary(df, MIN_ROWS, max_null_ratio)
    return s.select(
        "worst_column", F.col("max_null_ratio").alias("null_ratio"),
        F.lit(max_null_ratio).alias("max_null_ratio"),
        (F.col("max_null_ratio") <= max_null_ratio).alias("passed"))


def require(check: DataFrame, name: str) -> DataFrame:
    """``check`` itself if its one row passed; else raise :class:`QualityGateError` with what it measured."""
    outcome = check.first()
    if not outcome.passed:
        raise QualityGateError(f"{name} failed: {outcome.asDict()}")
    return check


def check_duplicate_keys(df: DataFrame) -> DataFrame:
    """Rows minus distinct meter ids (null one value); a warning only."""
    m = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("meter_id").alias("distinct_ids"),
        F.max(F.col("meter_id").isNull().cast("int")).alias("has_null_id"),
    )
    dupes = F.col("rows") - F.col("distinct_ids") - F.coalesce(F.col("has_null_id"), F.lit(0))
    return m.select(dupes.alias("duplicates"), (dupes == 0).alias("passed"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: missing values (null, or NaN for doubles) and their share."""
    cols = df.columns
    m = df.agg(F.count(F.lit(1)).alias("rows"),
               *[F.count_if(_missing(df, c)).alias(f"missing_{i}") for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"missing_{i}").alias("nulls")) for i, c in enumerate(cols)
    ])
    return m.select("rows", F.inline(rows)).select(
        "column", "nulls",
        F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).otherwise(F.lit(0.0)).alias("share"))


def failure_cases(df: DataFrame) -> DataFrame:
    """Each failing (column, check, value) with the number of rows carrying it.

    A declared column that is absent or mistyped gives one case, its type.
    """
    problems, types = schema_problems(df), dict(df.dtypes)
    wrong = df.sparkSession.createDataFrame([(c, "type", types.get(c), 0) for c in problems], "column string, check string, failure_case string, rows long")
    df = conforming(df)
    cases = F.array(*[
        F.when(fails, F.struct(F.lit(col).alias("column"), F.lit(check).alias("check"),
                               case.alias("failure_case")))
        for col, check, fails, case in _check_failures(df) if col not in problems
    ] or [F.lit(None).cast("struct<column:string,check:string,failure_case:string>")])
    found = (
        df.select(F.explode(F.array_compact(cases)).alias("f"))
        .groupBy("f.column", "f.check", "f.failure_case")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return found.union(wrong) if problems else found


@dataclass
class GateOutcome:
    passed: bool
    failed_check: str | None
    row_count: int
    max_null_ratio: float
    failures: int
    duplicate_meter_ids: int


def evaluate_gate(df: DataFrame, min_rows: int = MIN_ROWS, max_null_ratio: float = MAX_NULL_RATIO,
                  cases_path: str | None = None, measured: DataFrame | None = None) -> GateOutcome:
    """Run the gate; raise :class:`QualityGateError` on a blocking failure.

    The message names the first failing check.  All failure cases of a column
    check are stored as a table in a new folder, ``cases_path`` if given; the
    message names the folder, the number of cases and the most frequent ones.  Duplicate meter ids are logged as a warning.
    """
    row = quality_gate(df, min_rows, max_null_ratio, measured).first()
    outcome = GateOutcome(**row.asDict())
    if outcome.duplicate_meter_ids:
        import logging
        logging.getLogger(__name__).warning("quality gate: %d duplicate meter ids", outcome.duplicate_meter_ids)
    if not outcome.passed:
        detail = ""
        if outcome.failed_check == "column_checks":
            path = cases_path or new_run_dir(df.sparkSession, "failure_cases")
            failure_cases(df).write.parquet(path)
            cases = df.sparkSession.read.parquet(path)
            most = cases.orderBy(F.desc("rows"), "column", "check", "failure_case").limit(NAMED_CASES).collect()
            detail = f"; {cases.count()} cases in {path}, most frequent: " + ", ".join(f"{r.column}.{r.check}={r.failure_case!r} x{r.rows}" for r in most)
        raise QualityGateError(
            f"quality gate failed on {outcome.failed_check}: rows={outcome.row_count}, "
            f"max_null_ratio={outcome.max_null_ratio}, failures={outcome.failures}{detail}")
    return outcome
