"""Entity (jurisdiction) operators: aliases, canonical names and matching.

The dimension and alias tables are small, fixed reference tables. Joins to
them are written as plain joins: Catalyst broadcasts them from their measured
size (and falls back to a shuffle join beyond the threshold), so no hint is
hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import collapse_blanks, strip_blanks, title_case
from .lineage import cut_lineage


def canonicalize(df: DataFrame, col: str, aliases: DataFrame, alias_col: str = "alias",
                 canonical_col: str = "canonical", out: str | None = None) -> DataFrame:
    """Replace ``col`` by its canonical name where it equals an alias exactly (one hop).

    With ``out`` the canonical name goes to a new column and ``col`` is kept.
    """
    rules = aliases.select(F.col(alias_col).alias("_alias"), F.col(canonical_col).alias("_canonical"))
    joined = df.join(rules, df[col] == rules["_alias"], "left")
    target = out or col
    canonical = F.coalesce(F.col("_canonical"), F.col(col)).alias(target)
    cols = [canonical if c == target else F.col(f"`{c}`") for c in df.columns]
    if target not in df.columns:
        cols.append(canonical)
    return joined.select(*cols)


def merge_entities(df: DataFrame, col: str, aliases: DataFrame, by=(), values=("cases",)) -> DataFrame:
    """Fold aliased entities into their canonical one and sum ``values`` again."""
    merged = canonicalize(df, col, aliases)
    return merged.groupBy(col, *by).agg(*[F.sum(v).alias(v) for v in values])


def panel_entities(dimension: DataFrame, aliases: DataFrame) -> DataFrame:
    """Jurisdictions that get panel rows: the dimension without its aliases."""
    alias_names = aliases.select(F.col("alias").alias("state"))
    return dimension.select("state", "code").join(alias_names, "state", "left_anti")


def canonical_entity_map(feed_states: DataFrame, dimension: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct non-null parsed state with its canonical name, dimension membership and rows."""
    counts = (feed_states.where(F.col("state").isNotNull()).groupBy("state")
              .agg(F.count(F.lit(1)).alias("rows")))
    known = dimension.select(F.col("state").alias("_dim")).distinct()
    rules = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    return (counts.join(rules, counts["state"] == rules["_alias"], "left")
            .join(known, counts["state"] == known["_dim"], "left")
            .select("state", F.coalesce("_canonical", "state").alias("canonical"),
                    F.col("_dim").isNotNull().alias("in_dimension"), "rows"))


def title_case_labels(dimension: DataFrame) -> DataFrame:
    """Display titles for the jurisdictions: state, title, code."""
    return dimension.select("state", title_case("state").alias("title"), "code")


def alias_resolution(aliases: DataFrame, alias_col: str = "alias", canonical_col: str = "canonical") -> DataFrame:
    """Follow alias rules to their end: alias, resolved name and hop count; cycles give nulls.

    Each round joins the current names against the rules and moves every name
    that is still an alias one hop on; a name already on its path marks a
    cycle. Rounds stop when nothing moves (at most the number of rules), and
    each round's result is checkpointed so the plan does not grow.
    """
    rules = (aliases.select(F.col(alias_col).alias("_from"), F.col(canonical_col).alias("_to"))
             .dropDuplicates(["_from"]))
    state = rules.select(F.col("_from").alias("alias"), F.col("_to").alias("name"), F.lit(1).alias("hops"),
                         F.array("_from", "_to").alias("path"), (F.col("_from") == F.col("_to")).alias("cycle"))
    for _ in range(rules.count() + 1):
        step = state.join(rules, (state["name"] == rules["_from"]) & ~state["cycle"], "left")
        moved = F.col("_to").isNotNull()
        revisit = moved & F.array_contains("path", F.col("_to"))
        state = cut_lineage(step.select(
            "alias",
            F.when(moved, F.col("_to")).otherwise(F.col("name")).alias("name"),
            (F.col("hops") + F.when(moved, 1).otherwise(0)).alias("hops"),
            F.when(moved, F.concat("path", F.array("_to"))).otherwise(F.col("path")).alias("path"),
            (F.col("cycle") | revisit).alias("cycle"),
            (moved & ~revisit).alias("_moved"),
        ))
        if state.where("_moved").isEmpty():
            break
        state = state.drop("_moved")
    return state.select(
        "alias",
        F.when(~F.col("cycle"), F.col("name")).alias("resolved"),
        F.when(~F.col("cycle"), F.col("hops")).cast("int").alias("hops"),
    )


def merged_baseline(baseline: DataFrame, aliases: DataFrame, state_col: str = "state",
                    value_col: str = "base_cases") -> DataFrame:
    """Baseline with aliased names (exact match) folded into their canonical one."""
    return merge_entities(baseline.select(state_col, value_col), state_col, aliases, values=(value_col,))


def fuzzy_jurisdiction_match(feed_states: DataFrame, dimension: DataFrame, max_distance: int = 2) -> DataFrame:
    """Unknown parsed state texts matched to the single jurisdiction within ``max_distance`` edits.

    The jurisdiction names (a fixed, small reference list) are packed into one
    array by a scalar subquery, and each candidate is compared with all of
    them inside its own row; no pair rows are produced.
    """
    counts = (feed_states.where(F.col("state").isNotNull()).groupBy("state")
              .agg(F.count(F.lit(1)).alias("rows")))
    known = dimension.select(F.col("state").alias("_dim")).distinct()
    trimmed = strip_blanks("state")
    candidates = counts.join(known, trimmed == known["_dim"], "left_anti")
    names = dimension.select(F.array_distinct(F.collect_list("state"))).scalar()
    scored = candidates.select("state", "rows", names.alias("_names")).select(
        "state", "rows",
        F.transform("_names", lambda n: F.struct(F.levenshtein(strip_blanks("state"), n).alias("d"),
                                                 n.alias("name"))).alias("_scores"))
    best = F.array_min(F.transform("_scores", lambda s: s["d"]))
    at_best = F.filter("_scores", lambda s: s["d"] == F.col("_best"))
    return (scored.withColumn("_best", best)
            .select(F.col("state").alias("state_text"), F.col("_best").cast("int").alias("distance"),
                    F.when((F.col("_best") <= max_distance) & (F.size(at_best) == 1),
                           F.element_at(at_best, 1)["name"]).alias("matched"),
                    "rows"))


def location_places(conformed: DataFrame) -> DataFrame:
    """Distinct (location_id, place) pairs; place is the normalised county and state."""
    county = collapse_blanks("county")
    state = collapse_blanks("state")
    return (conformed.where(F.col("state").isNotNull())
            .select("location_id", county.alias("_county"), state.alias("_state"))
            .where(F.col("_county").isNotNull() & (F.col("_county") != ""))
            .select("location_id", F.to_json(F.array("_county", "_state")).alias("place"))
            .distinct())
