"""Profiling of functional dependencies, inclusion dependencies and conflicting values."""

from collections.abc import Collection, Mapping
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchguard.functions.sqltext import identifier, literal, literals
from vouchguard.operators.cells import SLOT_TYPES, Cells, slot_sql
from vouchguard.operators.scans import Scan, apply_within_groups
from vouchguard.sources.tables import create_literal_df

_WORD_BITS = 64


def _lossless_string_sql(name: str, type_name: str) -> str:
    slot_exprs = (
        f"CAST({slot_sql(slot, identifier(name), type_name)} AS STRING)"
        for slot in reversed(SLOT_TYPES)
    )
    return f"coalesce({', '.join(slot_exprs)})"


def _count_value_pairs(df: DataFrame) -> DataFrame:
    """Count ``rows``, distinct ``records`` and maximum ``copies`` of a record per value pair of columns ``a`` < ``b``.

    Column 0 is the record id. It is replaced with a constant, as every pair involving it would otherwise
    produce its own row. Records that differ only by id are then expanded into pairs only once.
    """
    strings_df = df.selectExpr(
        *(
            f"{_lossless_string_sql(*column)} AS v{i}"
            for i, column in enumerate(df.dtypes)
        )
    )
    value_exprs = ["''", *strings_df.columns[1:]]
    pair_exprs = [
        f"{a}, {b}, {value_exprs[a]}, {value_exprs[b]}"
        for a, b in combinations(range(len(value_exprs)), 2)
    ]
    return (
        strings_df.groupBy(*strings_df.columns)
        .count()
        .groupBy(*strings_df.columns[1:])
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("records"),
            F.max("count").alias("copies"),
        )
        .select(
            "*",
            F.expr(
                f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (a, b, a_value, b_value)"
            ),
        )
        .groupBy("a", "b", "a_value", "b_value")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("records").alias("records"),
            F.max("copies").alias("copies"),
        )
    )


def find_functional_dependencies(df: DataFrame, id_col: str) -> DataFrame:
    """Measure how well the dependency ``determinant`` -> ``dependent`` holds for each ordered column pair.

    Reports the number of distinct non-null determinant values, how many map to multiple dependent values
    (including null), and the minimum rows to drop for the dependency to hold. Value pairs are counted once
    and reused for both directions. ``id_col`` must be non-null and unique except for exact duplicates.
    """
    columns = [id_col, *(name for name in df.columns if name != id_col)]
    metrics_df = (
        _count_value_pairs(df.selectExpr(*map(identifier, columns)))
        .selectExpr(
            "stack(2, a, b, a_value, b, a, b_value) AS (a, b, key_value)",
            "rows",
            "records",
            "copies",
        )
        .filter("key_value IS NOT NULL")
        .groupBy("a", "b", "key_value")
        .agg(
            F.expr("if(a = 0, sum(records), 1) AS key_values"),
            F.expr(
                "if(a = 0, 0, sum(rows) - max(if(b = 0, copies, rows))) AS dissenting"
            ),
        )
        .groupBy("a", "b")
        .agg(
            F.sum("key_values").alias("key_values"),
            F.expr("count_if(dissenting > 0) AS conflicting_values"),
            F.sum("dissenting").alias("rows_to_drop"),
        )
    )
    column_pairs = [
        (a, b, columns[a], columns[b]) for a, b in permutations(range(len(columns)), 2)
    ]
    pairs_df = create_literal_df(
        df.sparkSession,
        column_pairs,
        "a int, b int, determinant string, dependent string",
    )
    return (
        pairs_df.join(F.broadcast(metrics_df), ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0)
    )


def find_inclusion_dependencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the containment of the first column in the second for each ordered pair of overlapping string columns.

    Avoids pairwise joins. A single shuffle builds a bitset of the columns containing each distinct value,
    and the overlaps of all column pairs are derived from the counts per bitset.
    """
    cells = Cells(tables, text_only=True)
    bitset_exprs = (
        f"bit_or(if(column_no DIV {_WORD_BITS} = {word_index}, shiftleft(1L, column_no % {_WORD_BITS}), 0L))"
        for word_index in range(len(cells.columns) // _WORD_BITS + 1)
    )
    bitset_counts_df = (
        cells.rows()
        .filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.expr(f"array({', '.join(bitset_exprs)}) AS bits"))
        .groupBy("bits")
        .agg(F.count("*").alias("value_count"))
    )
    names_sql = (
        f"array({literals(f'{table}.{name}' for table, name, _ in cells.columns)})"
    )
    decode_sql = f"filter({names_sql}, (name, n) -> bit_get(bits[CAST(n DIV {_WORD_BITS} AS INT)], n % {_WORD_BITS}) = 1)"
    # Use explode_outer: with plain explode, Spark infers a filter that decodes the bitset of every distinct value.
    overlaps_df = (
        bitset_counts_df.selectExpr(f"{decode_sql} AS holders", "value_count")
        .withColumn("from_column", F.explode_outer("holders"))
        .withColumn("to_column", F.explode_outer("holders"))
        .groupBy("from_column", "to_column")
        .agg(F.sum("value_count").alias("shared_values"))
    )
    # A column's largest overlap is with itself, so the maximum is its distinct count.
    with_totals_df = overlaps_df.selectExpr(
        "*", "max(shared_values) OVER (PARTITION BY from_column) AS from_values"
    )
    return with_totals_df.filter("from_column != to_column").selectExpr(
        "from_column",
        "to_column",
        "from_values",
        "shared_values",
        "shared_values / from_values AS containment",
    )


def conflicting_values(
    df: DataFrame, key: str, order_by: str, compare_cols: Collection[str]
) -> DataFrame:
    """Return one row per key and compared column with multiple distinct values, counting null as a value.

    ``kept_value`` and ``latest_value`` come from the first and last records, sorted by ``order_by``.
    """
    stack_args = ", ".join(
        f"{literal(name)}, CAST({identifier(name)} AS STRING)" for name in compare_cols
    )

    def find_conflicts(groups_df: DataFrame, _: Scan) -> DataFrame:
        return (
            groups_df.select(
                key,
                order_by,
                F.expr(
                    f"stack({len(compare_cols)}, {stack_args}) AS (column_name, value)"
                ),
            )
            .groupBy(key, "column_name", "value")
            .agg(
                F.count("*").alias("records"),
                F.min(order_by).alias("first_seen"),
                F.max(order_by).alias("last_seen"),
            )
            .groupBy(key, "column_name")
            .agg(
                F.count("*").alias("value_count"),
                F.sum("records").alias("record_count"),
                F.min_by("value", "first_seen").alias("kept_value"),
                F.max_by("value", "last_seen").alias("latest_value"),
            )
            .filter("value_count > 1")
        )

    return apply_within_groups(df, [key], find_conflicts)
