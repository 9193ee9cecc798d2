"""Mix sources to target weights along a curriculum that changes over training time.

Each source has a weight schedule: its share of the mix at training time ``t`` in
[0, 1] is ``weight * (1 + ramp * (2t - 1))``. The schedule integrates to ``weight``
over the run, whatever the ramp. The words a source has delivered by time ``t`` are
therefore ``target * (t + ramp * (t^2 - t))``, and inverting this at a document's
place in its source's word stream gives the document's training position.

Everything is a DataFrame function. Running totals inside a source are summed over
the levels of a small tree of ranges, so no task sees a whole source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import read, stored

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 256
#: What a target leaves open is settled from the documents around the end of each size class's share. On both sides, they hold
#: the words of this many of the class's largest documents.
OFFERED = 2
#: How finely sums of offered documents are told apart.
GRAIN = 200


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: int
) -> DataFrame:
    """Words that the mix takes from each source: ``source, source_size, target, ramp_sign``.

    Sources, sorted by code point with null last, take ``weights`` in turn and split
    ``share`` times all words. No target passes ``most_repeats`` times its source. What is cut off
    there is shared again among the other sources by weight, which has a closed form: the
    common level is the largest of (budget - caps of fuller sources) / (weights of the rest).
    The windows run over one row for each source, not over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    listed = totals.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    )
    capped = listed.withColumn("cap", F.lit(float(most_repeats)) * F.col("source_size"))
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.lit(share) * F.sum("source_size").over(everything)
    level = capped.withColumn(
        "level",
        (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)),
    )
    return level.select(
        "source",
        "source_size",
        F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"),
        F.when(F.col("turn") % 2 == 0, 1.0).otherwise(-1.0).alias("ramp_sign"),
    )


def running_start(rows: DataFrame, key: str, levels: list[str], order: list[str]) -> DataFrame:
    """Add ``start``: the sum of ``size`` over the rows of the same ``key`` that come before.

    Rows are ordered by ``levels`` and then ``order``. Each level splits its parent's rows into at
    most a few hundred ranges; only the last window touches the rows themselves.
    """
    offsets = None
    for depth in range(1, len(levels) + 1):
        path = [key, *levels[:depth]]
        window = Window.partitionBy(*path[:-1]).orderBy(path[-1])
        totals = rows.groupBy(*path).agg(F.sum("size").alias("total"))
        part = totals.select(
            *path,
            F.coalesce(
                F.sum("total").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("offset"),
        )
        if offsets is not None:
            part = part.join(offsets.withColumnRenamed("offset", "above"), path[:-1]).select(
                *path, (F.col("offset") + F.col("above")).alias("offset")
            )
        offsets = part
    path = [key, *levels]
    leaf = Window.partitionBy(*path).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("inside", F.coalesce(F.sum("size").over(leaf), F.lit(0)))
    return inside.join(offsets, path).withColumn("start", F.col("inside") + F.col("offset")).drop("inside", "offset")


def _range_of(byte: int) -> Column:
    """One byte of ``hash``, counted from the most significant, as a range number."""
    shifted = F.shiftrightunsigned("hash", 56 - 8 * byte)
    return shifted.bitwiseAND(F.lit(RANGES - 1)).cast("int")


def _nearest_choice(offers: Column, remainder: Column) -> Column:
    """Those of ``offers`` whose sizes add up to nearly ``remainder``, be it above or below.

    Offer by offer, the sums that can be reached are listed. Of sums that lie within ``1 / GRAIN`` of the remainder, one
    is kept, so the list stays short.
    """
    grain = F.greatest(remainder / GRAIN, F.lit(1.0))
    nothing = F.struct(remainder.alias("left"), F.filter(offers, lambda _: F.lit(False)).alias("added"))

    def thinned(sums: Column) -> Column:
        def is_first(one: Column, at: Column) -> Column:
            return (at == 0) | (F.floor(one["left"] / grain) != F.floor(F.get(sums, at - 1)["left"] / grain))

        return F.filter(sums, is_first)

    def step(sums: Column, offer: Column) -> Column:
        open_sums = F.filter(sums, lambda one: (one["left"] > 0) & (one["left"] - offer["size"] > -remainder))
        further = F.transform(
            open_sums,
            lambda one: F.struct((one["left"] - offer["size"]).alias("left"), F.array_append(one["added"], offer).alias("added")),
        )
        # A list of one element gives the sorted sums a name, so that they are sorted once.
        return F.get(F.transform(F.array(F.sort_array(F.concat(sums, further))), thinned), F.lit(0))

    def nearest(sums: Column) -> Column:
        return F.array_min(F.transform(sums, lambda one: F.struct(F.abs(one["left"]), one["added"].alias("added"))))["added"]

    return F.aggregate(offers, F.array(nothing), step, nearest)


def mix_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most_repeats: int = 2,
    ramp: float = 0.5,
) -> DataFrame:
    """How often each document is taken, and when in training.

    Returns ``doc_id, size, source_size, target, copies, taken, positions``, one row for each row of
    ``docs``, sorted by range of the first position. ``size`` counts words, and a null text has none.
    ``positions`` holds one training time in [0, 1] for each copy.

    A source gives its whole content as often as its target allows. For the rest of the target, documents
    of every size class (1, 2-3, 4-7 ... words) are drawn by hash, the same share of each class, so that
    short and long texts are equally likely to be taken. The few documents around the end of each class's share
    are offered for what is then still open, and a choice among them that ends near the target is taken, be it above
    or below. Documents without words have nothing to give and no position. Null sources form a source
    of their own. Every order rests on hashes of the document's id, source and text, so reruns agree. A column ``_row`` of
    ``docs`` is passed on.
    ``ramp`` tilts the schedules: sources in odd places come more often late in training, the others early.
    """
    missing, name = F.isnull("source"), F.coalesce("source", F.lit(""))
    ids = ["doc_id", *(name for name in docs.columns if name == "_row")]
    sized = stored(
        docs.select(
            *ids,
            "source",
            F.struct(missing.alias("missing"), name.alias("name")).alias("key"),
            F.xxhash64("doc_id", "source", "text").alias("hash"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        )
    )
    targets = source_targets(sized, weights, share, most_repeats)
    targets = stored(
        targets.select(
            F.struct(missing.alias("missing"), name.alias("name")).alias("key"),
            "source_size",
            "target",
            (F.col("ramp_sign") * ramp).alias("ramp"),
        )
    )
    levels = sized.select(
        *ids,
        "key",
        "hash",
        "size",
        F.length(F.bin("size")).alias("size_class"),
        _range_of(0).alias("range"),
        _range_of(1).alias("finer_range"),
    )
    words = F.greatest("source_size", F.lit(1))
    rounds = F.floor(F.col("target") / words)
    rest = F.col("target") - rounds * words
    of_class = F.struct("key", "size_class")
    classes = levels.groupBy(of_class.alias("of_class")).agg(F.sum("size").alias("class_size"))
    quota = rest / words * F.col("class_size")
    margin = OFFERED * F.pow(F.lit(2.0), "size_class")
    drawn = F.col("start") + F.col("size") <= quota - margin
    drawn_by_class = stored(
        running_start(levels.withColumn("of_class", of_class), "of_class", ["range"], ["hash", "doc_id"])
        .join(classes, "of_class")
        .join(targets, "key")
        .select(
            *levels.columns,
            drawn.alias("drawn"),
            # Names a document within its source: those with words start at different places of their class.
            F.when(~drawn & (F.col("start") <= quota + margin) & (F.col("size") > 0), F.struct("size", "size_class", "start")).alias("offer"),
        )
    )
    # At most ten offers for each size class of a source.
    given = drawn_by_class.groupBy("key").agg(
        F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0)).alias("given"),
        F.sort_array(F.collect_list("offer"), asc=False).alias("offers"),
    )
    settled = stored(
        given.join(targets, "key").select("key", _nearest_choice(F.col("offers"), rest - F.col("given")).alias("added"))
    )
    taken = F.col("drawn") | F.coalesce(F.array_contains("added", F.col("offer")), F.lit(False))
    in_order = running_start(
        drawn_by_class.join(settled, "key").select(*levels.columns, taken.alias("taken")),
        "key",
        ["range", "finer_range"],
        ["hash", "doc_id"],
    ).join(targets, "key")
    copies = F.when(F.col("size") > 0, rounds + F.col("taken").cast("long")).otherwise(F.lit(0)).cast("int")
    place = F.col("start") / words

    def time(turn: Column) -> Column:
        """Training time at which the source's demand reaches this copy's place."""
        delivered = (turn + place * F.least(F.lit(1.0), F.col("target") / words - turn)) * words
        met = F.least(delivered / F.greatest("target", F.lit(1.0)), F.lit(1.0))
        level = 1 - F.col("ramp")
        return 2 * met / (level + F.sqrt(level * level + 4 * F.col("ramp") * met))

    return (
        in_order.withColumn("copies", copies)
        .select(
            *ids,
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
            F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), time))
            .otherwise(F.array().cast("array<double>"))
            .alias("positions"),
        )
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )


def mixed_documents(docs: DataFrame, **plan: object) -> DataFrame:
    """``docs`` in training order, each row as often as the mix takes it.

    ``position`` is added (one that ``docs`` has is replaced): a number for each returned row, distinct and rising in training order,
    with gaps. Later steps that regroup rows can restore the order by it. Null and repeated ids do no harm. Columns
    named ``_row`` and ``_place`` are reserved.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    places = mix_plan(rows, **plan).where("copies > 0").select("_row", F.explode("positions").alias("_place"))
    columns = [name for name in docs.columns if name != "position"]
    ordered = rows.join(places, "_row").orderBy("_place", "doc_id", "_row")
    # Ids rise with the partition and the row in it, which follow the order just made.
    return ordered.select(*columns, F.monotonically_increasing_id().alias("position"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix plan of the whole ``documents`` table, one row for each document."""
    return mix_plan(read(spark, source_dir, "documents", "doc_id", "source", "text"))
