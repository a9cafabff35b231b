"""Ingredients: recipes, topping lists, labels and usage (bill of materials).

Where toppings are only counted, ids are exploded, counted and then joined with their
names. Labels need the names of one line together: its ids are exploded, joined and put
together again (``with_names``), whatever the number of toppings. Lines without ids, which are
most of them, are left out of that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import parse_id_list
from tillroll.operators.cleaning import delivered_lines
from tillroll.operators.orders import has_change

LIST_SEPARATOR = ", "
EXCLUDE_PREFIX, EXTRA_PREFIX, PART_SEPARATOR = "Exclude ", "Extra ", " - "
RECIPE_MARK = "2x"
EXCLUSION_KIND, EXTRA_KIND = "exclusion", "extra"


def with_names(rows: DataFrame, toppings: DataFrame, *id_lists: str) -> DataFrame:
    """``rows`` with ``_names``, a map from the topping ids in their ``id_lists`` to names.

    Ids without a topping are not in the map. Rows with ids are spread over them, joined with
    the toppings and put together again; identical rows go through that as one. Rows without
    ids get an empty map where they are.
    """
    ids = F.concat(*id_lists)
    has_ids = F.coalesce(F.size(ids) > 0, F.lit(False))
    once = rows.where(has_ids).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    used = once.withColumn("_id", F.explode(F.array_distinct(ids)))
    names = toppings.select(F.col("topping_id").alias("_id"), "topping_name", F.lit(True).alias("_known"))
    entry = F.when(F.col("_known"), F.struct("_id", "_name"))
    named = (
        used.join(names.withColumnRenamed("topping_name", "_name"), "_id", "left")
        .withColumn("_entry", entry)
        .groupBy(*rows.columns, "_copies")
        .agg(F.map_from_entries(F.collect_list("_entry")).alias("_names"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        .drop("_copy", "_copies")
    )
    nothing = F.create_map().cast(named.schema["_names"].dataType)
    return named.unionByName(rows.where(~has_ids).withColumn("_names", nothing))


def with_recipe(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Lines with ``_recipe``, the topping ids of their product's recipe; empty without one."""
    parsed = recipes.select("pizza_id", parse_id_list("toppings").alias("_recipe"))
    none = F.array().cast("array<int>")
    return lines.join(parsed, "pizza_id", "left").withColumn("_recipe", F.coalesce("_recipe", none))


def recipe_toppings(recipes: DataFrame) -> DataFrame:
    """One row per listed topping id of each recipe, 1-based position in list order."""
    return recipes.select(
        "pizza_id", F.posexplode(parse_id_list("toppings")).alias("pos", "topping_id")
    ).select("pizza_id", (F.col("pos") + 1).alias("position"), "topping_id")


def exploded_toppings(lines: DataFrame) -> DataFrame:
    """One row per id occurrence in each line's parsed exclusion and extra lists."""
    def side(column: str, kind: str) -> DataFrame:
        return lines.select(
            "order_id", "pizza_id", F.posexplode(column).alias("pos", "topping_id")
        ).select(
            "order_id",
            "pizza_id",
            F.lit(kind).alias("list_kind"),
            (F.col("pos") + 1).alias("position"),
            "topping_id",
        )

    return side("exclusion_ids", EXCLUSION_KIND).unionByName(side("extra_ids", EXTRA_KIND))


def _names(ids: Column, names_map: Column) -> Column:
    """Names of the ids that have one, in list order, repeats kept."""
    return F.filter(F.transform(ids, lambda x: F.element_at(names_map, x)), lambda n: n.isNotNull())


def _joined_or_null(names: Column) -> Column:
    return F.when(F.size(names) > 0, F.array_join(names, LIST_SEPARATOR))


def standard_ingredients(recipes: DataFrame, toppings: DataFrame, names: DataFrame) -> DataFrame:
    """Each named product's recipe as a comma-separated list of topping names."""
    products = names.select("pizza_id", "pizza_name").join(recipes, "pizza_id")
    products = products.select("pizza_id", "pizza_name", parse_id_list("toppings").alias("_recipe"))
    listed = F.array_join(_names(F.col("_recipe"), F.col("_names")), LIST_SEPARATOR)
    return with_names(products, toppings, "_recipe").select(
        "pizza_id", "pizza_name", listed.alias("standard_toppings")
    )


def top_toppings(lines: DataFrame, toppings: DataFrame, column: str, k: int = 1) -> DataFrame:
    """The k topping names used most in a list column; ties by name (binary)."""
    return (
        lines.select(F.explode(column).alias("topping_id"))
        .join(toppings.select("topping_id", "topping_name"), "topping_id")
        .groupBy("topping_name")
        .agg(F.count(F.lit(1)).alias("total_toppings_used"))
        .orderBy(F.desc("total_toppings_used"), F.asc("topping_name"))
        .limit(k)
    )


def top_extra(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    return top_toppings(lines, toppings, "extra_ids", k)


def top_exclusion(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    return top_toppings(lines, toppings, "exclusion_ids", k)


def approx_top_extras(lines: DataFrame, toppings: DataFrame, k: int = 5) -> DataFrame:
    """The k most added extras with counts, in one pass of bounded memory.

    Extras are counted per topping id with map-side partial aggregation: the state
    per task is one counter per distinct id, whatever the number of lines, and Spark
    spills it if need be. The counts are exact, which satisfies any error bound.
    """
    counts = (
        lines.select(F.explode("extra_ids").alias("topping_id"))
        .groupBy("topping_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.join(toppings.select("topping_id", "topping_name"), "topping_id")
        .groupBy("topping_name")
        .agg(F.sum("n").cast("double").alias("approx_count"))
        .orderBy(F.desc("approx_count"), F.asc("topping_name"))
        .limit(k)
    )


def _change_lists(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    return with_names(lines, toppings, "exclusion_ids", "extra_ids").withColumns(
        {
            "exclusions_list": _joined_or_null(_names(F.col("exclusion_ids"), F.col("_names"))),
            "extras_list": _joined_or_null(_names(F.col("extra_ids"), F.col("_names"))),
        }
    ).drop("_names")


def order_item_labels(numbered_lines: DataFrame, toppings: DataFrame, names: DataFrame) -> DataFrame:
    """A change label per numbered line: 'Exclude a, b - Extra c', NULL without changes.

    ``numbered_lines`` are typed lines carrying ``unique_row_id``.
    """
    labelled = _change_lists(numbered_lines, toppings).join(
        names.select("pizza_id", "pizza_name"), "pizza_id", "left"
    )
    excl = F.concat(F.lit(EXCLUDE_PREFIX), F.col("exclusions_list"))
    extra = F.concat(F.lit(EXTRA_PREFIX), F.col("extras_list"))
    info = F.when(
        F.col("exclusions_list").isNotNull() | F.col("extras_list").isNotNull(),
        F.concat_ws(PART_SEPARATOR, excl, extra),
    )
    return labelled.select(
        "unique_row_id",
        "order_id",
        "pizza_name",
        "exclusions_list",
        "extras_list",
        info.alias("order_item_information"),
    )


def order_item_labels_named(lines: DataFrame, toppings: DataFrame, names: DataFrame) -> DataFrame:
    """Labels that start with the product name: 'Name - Exclude a, b - Extra c'."""
    labelled = _change_lists(lines, toppings).join(names.select("pizza_id", "pizza_name"), "pizza_id")
    item = F.concat_ws(
        PART_SEPARATOR,
        F.col("pizza_name"),
        F.concat(F.lit(EXCLUDE_PREFIX), F.col("exclusions_list")),
        F.concat(F.lit(EXTRA_PREFIX), F.col("extras_list")),
    )
    return labelled.select("order_id", item.alias("order_item"))


def ingredient_labels(
    lines: DataFrame, recipes: DataFrame, toppings: DataFrame, names: DataFrame
) -> DataFrame:
    """Per line, 'Name: ' + sorted extras (marked '2x' when in the recipe) + ', '.

    NULL when the line adds no named extra; exclusions and the base recipe are left out.
    """
    named = with_names(lines, toppings, "extra_ids").join(names.select("pizza_id", "pizza_name"), "pizza_id", "left")
    rows = with_recipe(named, recipes)
    known = F.filter("extra_ids", lambda x: F.element_at(F.col("_names"), x).isNotNull())
    entries = F.transform(
        known,
        lambda x: F.concat(
            F.when(F.array_contains(F.col("_recipe"), x), F.lit(RECIPE_MARK)).otherwise(F.lit("")),
            F.element_at(F.col("_names"), x),
        ),
    )
    label = F.when(
        F.size(entries) > 0,
        F.concat(
            F.coalesce(F.col("pizza_name"), F.lit("")),
            F.lit(": "),
            F.array_join(F.array_sort(entries), LIST_SEPARATOR),
            F.lit(LIST_SEPARATOR),
        ),
    )
    return rows.select("order_id", label.alias("final_order_ingredients"))


def _final_ids() -> Column:
    """Recipe ids minus every occurrence of an exclusion id, then every extra."""
    kept = F.filter("_recipe", lambda x: ~F.array_contains(F.col("exclusion_ids"), x))
    return F.concat(kept, F.col("extra_ids"))


def ingredient_labels_full(
    lines: DataFrame, recipes: DataFrame, toppings: DataFrame, names: DataFrame
) -> DataFrame:
    """Per named line, 'Name: ' + its full ingredient list, 'Nx' on repeats.

    Entries are sorted by lower-cased name, then name, then id. A label is made once for every
    product and set of changes; lines carry only these until they meet their label.
    """
    products = with_recipe(names.select("pizza_id", "pizza_name"), recipes)
    # The order of the ids and repeated exclusions don't show in a label.
    changed = lines.where(has_change()).select(
        "order_id",
        "pizza_id",
        F.array_sort(F.array_distinct("exclusion_ids")).alias("exclusion_ids"),
        F.array_sort("extra_ids").alias("extra_ids"),
    )
    variant = ["pizza_id", "exclusion_ids", "extra_ids"]
    variants = changed.select(*variant).distinct().join(products, "pizza_id")
    labels = _full_labels(variants.select(*variant, "pizza_name", _final_ids().alias("_ids")), toppings)
    changed = changed.join(labels, variant)
    standard = _full_labels(products.select("pizza_id", "pizza_name", F.col("_recipe").alias("_ids")), toppings)
    unchanged = lines.where(~has_change()).join(standard, "pizza_id")
    return changed.select("order_id", "ingredients").unionByName(unchanged.select("order_id", "ingredients"))


def _full_labels(products: DataFrame, toppings: DataFrame) -> DataFrame:
    """``products`` with ``ingredients``, the label made of their name and the topping ids in ``_ids``."""
    rows = with_names(products, toppings, "_ids")

    def sortable(x: Column) -> Column:
        name = F.element_at("_names", x)
        return F.struct(F.lower(name).alias("lower"), name.alias("name"), x.alias("id"))

    def entry(topping: Column) -> Column:
        n = F.size(F.filter("_ids", lambda x: x == topping["id"]))
        return F.when(n > 1, F.concat(n.cast("string"), F.lit("x"), topping["name"])).otherwise(topping["name"])

    known = F.filter(F.array_distinct("_ids"), lambda x: F.element_at("_names", x).isNotNull())
    entries = F.transform(F.array_sort(F.transform(known, sortable)), entry)
    label = F.concat(F.col("pizza_name"), F.lit(": "), F.array_join(entries, LIST_SEPARATOR))
    return rows.withColumn("ingredients", label)


def _name_counts(uses: DataFrame, toppings: DataFrame, count_col: str) -> DataFrame:
    """Sum of per-topping-id counts by topping name; unknown ids drop out."""
    return (
        uses.join(toppings.select("topping_id", "topping_name"), "topping_id")
        .groupBy("topping_name")
        .agg(F.sum(count_col).cast("long").alias("total_times_used"))
    )


def ingredient_usage(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Uses of each topping in delivered pizzas; an exclusion removes the topping
    from every line of its order.

    Products are counted before their recipes are looked up. Only lines of orders with
    exclusions are looked at again, to take off what their recipes would have used.
    """
    done = delivered_lines(lines, deliveries)
    recipe = recipes.select("pizza_id", F.explode(parse_id_list("toppings")).alias("topping_id"))
    count = F.count(F.lit(1)).alias("n")
    base = done.groupBy("pizza_id").agg(count).join(recipe, "pizza_id").select("topping_id", "n")
    excluded = done.select("order_id", F.explode("exclusion_ids").alias("topping_id")).distinct()
    left_out = (
        done.join(excluded, "order_id")
        .groupBy("pizza_id", "topping_id")
        .agg(count)
        .join(recipe, ["pizza_id", "topping_id"])
        .select("topping_id", (-F.col("n")).alias("n"))
    )
    extra = done.select(F.explode("extra_ids").alias("topping_id")).groupBy("topping_id").agg(count)
    uses = base.unionByName(left_out).unionByName(extra)
    per_topping = uses.groupBy("topping_id").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
    return _name_counts(per_topping, toppings, "n")


def topping_uses(lines: DataFrame, recipes: DataFrame, *keys: Column) -> DataFrame:
    """``n``, the uses of each topping id on ``lines``, per ``keys`` if there are any."""
    uses = with_recipe(lines, recipes).select(F.explode(_final_ids()).alias("topping_id"), *keys)
    return uses.groupBy(*uses.columns).agg(F.count(F.lit(1)).alias("n"))


def ingredient_usage_per_line(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Uses of each topping in delivered pizzas, exclusions acting per line."""
    return _name_counts(topping_uses(delivered_lines(lines, deliveries), recipes), toppings, "n")
