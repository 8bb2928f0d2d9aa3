"""Rule sets and tier lookups.

A rule set maps (category, metric) to a list of tiers ``{from?, target, points}``.
Without any ``from`` the tiers are *ceiling* tiers: a value scores the points of
the smallest target reaching it.  With a ``from`` on any tier they are *range*
tiers: a value scores the first tier whose [from, target] holds it, and a value
in a gap between tiers scores nothing.

Rule tables are tiny and bounded by the rule editor (a handful of categories,
metrics and tiers per set), so scoring joins them with a broadcast hint and does
the lookup with array functions on one row per (category, metric).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATEGORIES = ("REGULAR", "DELIVERY", "DIGITAL", "INSURANCE", "EVALUATION", "PUSH_LIST")
CHANNEL_METRICS = ("receipts", "sales", "avg_receipt", "units")
EVALUATION_METRICS = ("performance", "customer_service", "knowledge")
PUSH_METRIC = "quantity"
DEFAULT_RULE_SET = 1
RULE_KEY = ("category", "metric", "tier_idx")


def stored_tiers(tier_rows: DataFrame) -> DataFrame:
    """Stored tier rows of known categories, each (rule_set, category, metric, tier_idx) once."""
    return (tier_rows.filter(F.col("category").isin(*CATEGORIES))
            .dropDuplicates(["rule_set", *RULE_KEY]))


def merge_over_defaults(sets: DataFrame, defaults: DataFrame, set_col: str,
                        ids: DataFrame | None = None, present: DataFrame | None = None) -> DataFrame:
    """Tier rows of each set, with defaults for the known categories a set lacks.

    A category present in a set replaces the default category whole; ``present`` names
    them where a category can be present without tiers.  Missing
    (set, category) pairs come from an ``explode`` of the known categories and an
    anti join, so no cross product is formed.
    """
    present = (sets if present is None else present).select(set_col, "category").distinct()
    ids = sets.select(set_col).distinct() if ids is None else ids.select(set_col).distinct()
    wanted = ids.select(set_col, F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"))
    missing = wanted.join(present, [set_col, "category"], "left_anti")
    filled = missing.join(defaults, "category", "inner")
    return sets.unionByName(filled.select(*sets.columns))


def effective_rules(tier_rows: DataFrame, rule_set: int | None = None) -> DataFrame:
    """Tier table of each rule set (or one), defaults filled in, blank rows dropped.

    Columns: rule_set, category, metric, tier_idx, lo, target, points (truncated
    toward zero), mode (``range`` when any remaining tier of the metric has a lower
    bound, else ``ceiling``).
    """
    rows = stored_tiers(tier_rows).select("rule_set", *RULE_KEY, "lo", "target", "points")
    if rule_set is not None:
        rows = rows.filter(F.col("rule_set").isin(DEFAULT_RULE_SET, rule_set))
    defaults = rows.filter(F.col("rule_set") == DEFAULT_RULE_SET).drop("rule_set")
    if rule_set is not None:
        rows = rows.filter(F.col("rule_set") == rule_set)
    merged = merge_over_defaults(rows, defaults, "rule_set")
    kept = merged.filter(F.col("target").isNotNull() & F.col("points").isNotNull())
    kept = kept.withColumn("points", F.col("points").cast("bigint"))
    w = Window.partitionBy("rule_set", "category", "metric")
    mode = F.when(F.bool_or(F.col("lo").isNotNull()).over(w), "range").otherwise("ceiling")
    return kept.withColumn("mode", mode).select(
        F.col("rule_set").cast("bigint"), "category", "metric", F.col("tier_idx").cast("int"),
        F.col("lo").cast("double"), F.col("target").cast("double"), "points", "mode")


def tier_arrays(rules: DataFrame, key: tuple[str, ...] = ("rule_set",)) -> DataFrame:
    """One row per (set, category, metric): tiers sorted for both lookup modes.

    ``ceil`` is ordered by (target, tier_idx); ``rng`` by (lo, target, tier_idx)
    with a missing lower bound read as 0.
    """
    return rules.groupBy(*key, "category", "metric").agg(
        F.first("mode").alias("mode"),
        F.array_sort(F.collect_list(F.struct("target", "tier_idx", "points"))).alias("ceil"),
        F.array_sort(F.collect_list(F.struct(F.coalesce("lo", F.lit(0.0)).alias("lo"), "target",
                                             "tier_idx", "points"))).alias("rng"),
    )


def tier_points_sql(value: str, mode: str, ceil: str, rng: str, just_above: bool = False) -> str:
    """SQL for the points of ``value`` against sorted tiers (see ``tier_arrays``).

    Negative values and metrics without tiers score 0.  Ceiling: first target
    reaching the value, else the last tier.  Range: first tier holding the value;
    above the largest target the last tier by target; in a gap 0.  Written as
    one SQL expression so that Spark parses it in a single call.

    ``just_above`` asks for the points of values immediately above ``value`` instead: a tier
    that ends at ``value`` no longer holds them.
    """
    reaches, passes = (">", ">=") if just_above else (">=", ">")
    last = f"element_at({ceil}, -1)"
    ceiling = f"coalesce(get(filter({ceil}, t -> t.target {reaches} {value}), 0).points, {last}.points)"
    held = f"get(filter({rng}, t -> t.lo <= {value} AND t.target {reaches} {value}), 0).points"
    ranged = f"coalesce({held}, CASE WHEN {value} {passes} {last}.target THEN {last}.points END, CAST(0 AS BIGINT))"
    return (f"CASE WHEN {ceil} IS NULL OR size({ceil}) = 0 OR {value} < 0 THEN CAST(0 AS BIGINT) "
            f"WHEN {mode} = 'range' THEN {ranged} ELSE {ceiling} END")


def tier_points(value: str, mode: str, ceil: str, rng: str) -> Column:
    """Points of column ``value`` against tier columns (all given by name)."""
    return F.expr(tier_points_sql(f"`{value}`", f"`{mode}`", f"`{ceil}`", f"`{rng}`"))


def rule_rows(tier_rows: DataFrame, rule_sets: list[int], pairs: list[tuple[str, str]]) -> DataFrame:
    """One row per requested rule set; column ``t_<category>_<metric>`` holds its sorted tiers.

    Built from the stored form rows in a single aggregation: every row of the
    default set is also offered to each requested set as a default, and per
    category the set's own rows win when it has any (even blank ones).  Blank
    tiers are dropped and points truncated, as in ``effective_rules``.  The
    result has one row per rule set and one column per pair: a bounded
    configuration table, safe to broadcast next to any data.
    """
    ids = sorted(set(rule_sets))
    rows = stored_tiers(tier_rows).filter(F.col("rule_set").isin(*ids, DEFAULT_RULE_SET))
    targets = [F.when(F.col("rule_set") == i, F.struct(F.lit(i).cast("bigint").alias("s"), F.lit(False).alias("d")))
               for i in ids]
    targets += [F.when(F.col("rule_set") == DEFAULT_RULE_SET,
                       F.struct(F.lit(i).cast("bigint").alias("s"), F.lit(True).alias("d"))) for i in ids]
    rows = rows.select("*", F.explode(F.array(*targets)).alias("to")).filter(F.col("to").isNotNull())
    usable = F.col("target").isNotNull() & F.col("points").isNotNull()
    tier = F.struct(F.coalesce("lo", F.lit(0.0)).alias("lo"), F.col("target").cast("double").alias("target"),
                    F.col("tier_idx").cast("int").alias("tier_idx"),
                    F.col("points").cast("bigint").alias("points"), F.col("lo").isNotNull().alias("has_lo"))
    rows = rows.select(F.col("to.s").alias("s"), F.col("to.d").alias("d"), "category", "metric",
                       usable.alias("usable"), tier.alias("tier"))
    # Aggregates as SQL text: one parse each instead of many small expression calls.
    cats = sorted({c for c, _ in pairs})
    aggs = [F.expr(f"bool_or(NOT d AND category = '{c}')").alias(f"own_{c}") for c in cats]
    for c, m in pairs:
        this = f"category = '{c}' AND metric = '{m}' AND usable"
        aggs.append(F.expr(f"array_sort(collect_set(CASE WHEN {this} AND NOT d THEN tier END))").alias(f"o_{c}_{m}"))
        aggs.append(F.expr(f"array_sort(collect_set(CASE WHEN {this} AND d THEN tier END))").alias(f"d_{c}_{m}"))
    g = rows.groupBy(F.col("s").alias("rule_set")).agg(*aggs)
    out = [F.col("rule_set")]
    for c, m in pairs:
        r = f"CASE WHEN own_{c} THEN `o_{c}_{m}` ELSE `d_{c}_{m}` END"
        out.append(F.expr(
            f"named_struct('mode', CASE WHEN exists({r}, t -> t.has_lo) THEN 'range' ELSE 'ceiling' END, "
            f"'ceil', array_sort(transform({r}, t -> named_struct('target', t.target, 'tier_idx', t.tier_idx, "
            f"'points', t.points))), 'rng', {r})").alias(f"t_{c}_{m}"))
    return g.select(*out)


def tier_table(tier_rows: DataFrame, rule_sets: list[int], pairs: list[tuple[str, str]]) -> DataFrame:
    """``rule_rows`` in long form: one row per (rule_set, category, metric) with its tiers ``t``.

    A handful of rows per rule set, hence broadcast wherever it is joined.
    """
    wide = rule_rows(tier_rows, rule_sets, pairs)
    rows = ", ".join(f"'{c}', '{m}', `t_{c}_{m}`" for c, m in pairs)
    return wide.selectExpr("rule_set", f"stack({len(pairs)}, {rows}) AS (category, metric, t)")


def all_tiers(tier_rows: DataFrame) -> DataFrame:
    """``tier_table`` of every stored rule set, for jobs that look the set up in their rows."""
    return tier_arrays(effective_rules(tier_rows)).select(
        "rule_set", "category", "metric", F.struct("mode", "ceil", "rng").alias("t"))


def points_of(value: str, tiers: str) -> Column:
    """Points of column ``value`` against one ``rule_rows`` tier column (both by name)."""
    return F.expr(tier_points_sql(f"`{value}`", f"`{tiers}`.mode", f"`{tiers}`.ceil", f"`{tiers}`.rng"))


def better_rate(value: str, points: str, tiers: str) -> Column:
    """The nearest rate from ``value`` up that earns more than ``points``: struct (rate, points), or NULL.

    Points change only at 0 and at the bounds of tiers, so these and the value itself are tried in
    rising order.  Where a tier begins right after a bound, the bound itself still earns the old
    points; it is given with the points earned immediately above it.
    """
    of = (f"{tiers}.mode", f"{tiers}.ceil", f"{tiers}.rng")
    bounds = (f"array_sort(array_distinct(concat(array({value}, 0D), transform({tiers}.rng, t -> t.lo), "
              f"transform({tiers}.rng, t -> t.target))))")
    earned = (f"transform(filter({bounds}, b -> b >= {value}), b -> named_struct('rate', b, "
              f"'at', {tier_points_sql('b', *of)}, 'above', {tier_points_sql('b', *of, just_above=True)}))")
    first = f"get(filter({earned}, e -> greatest(e.at, e.above) > {points}), 0)"
    return F.expr(f"transform(array({first}), e -> CASE WHEN e IS NOT NULL THEN named_struct('rate', e.rate, "
                  f"'points', CASE WHEN e.at > {points} THEN e.at ELSE e.above END) END)[0]")


def score_long(values: DataFrame, arrays: DataFrame, on: list[str]) -> DataFrame:
    """Adds ``points`` to long (…, category, metric, value) rows.

    The tier side is one row per (set, category, metric), a size fixed by the rule
    editor, hence the broadcast hint; a metric without tiers scores 0.
    """
    j = values.join(F.broadcast(arrays), on, "left")
    return j.withColumn("points", tier_points("value", "mode", "ceil", "rng"))
