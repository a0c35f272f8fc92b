"""Mixing sources to target sizes by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Among
all rates that give every source its target number of words, entropy balancing
takes those closest to the documents' prior rates. They are the prior rates
times exp(tilt * words), with one tilt per source, the dual variable of that
source's constraint, up to the largest number of copies allowed. A source that
must grow is thus filled up with its longer documents, and one that must shrink
keeps its shorter ones. Rates are then rounded to whole copies so that each
source still meets its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from crmscope.llm.words import word_count
from crmscope.plans.storage import store

SPREAD = 64  # parts of a group of documents of equal source, prior and size


def _key(source: Column) -> Column:
    """A source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_copies: int) -> DataFrame:
    """``sources`` (source, source_size) with each source's target size.

    Sources by code point, null last, get the weights in turn and share ``share`` times all sizes in
    proportion to them. No target exceeds ``max_copies`` times its source; what is over goes to the
    others by weight until none is above. Works on one row per source.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                        ((position - 1) % len(weights) + 1).cast("int")))
    room = F.col("source_size") * F.lit(float(max_copies))
    # Sources fill up in order of room per weight. At the first one that does not, all others' level is known.
    by_room = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    levels = weighed.select(
        "*", room.alias("room"), F.sum("source_size").over(Window.partitionBy()).alias("total"),
        F.coalesce(F.sum(room).over(before), F.lit(0.0)).alias("filled"), F.sum("weight").over(rest).alias("sharing"),
    ).withColumn("level", (F.col("total") * F.lit(float(share)) - F.col("filled")) / F.col("sharing"))
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.struct("filled", "level")))
    level = F.coalesce(first.over(Window.partitionBy())["level"], F.lit(float("inf")))
    return levels.select("source", "source_size", F.least("room", F.col("weight") * level).alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-7,
            max_rounds: int = 60) -> DataFrame:
    """Solve the dual: (source_key, target, tilt) such that the tilted rates meet every source's target.

    ``sizes`` holds how many documents (n) have each (source_key, prior, size). Each Newton round
    aggregates, over all of them, what the current rates take and how fast that grows with the tilt, and
    moves every source's tilt at once. Steps are taken on the logarithm of what is taken; one that leaves
    the bounds known so far is replaced by their middle. Rounds end when every source is within
    ``tolerance`` of its target. Sources without words are left out.
    """
    most = F.lit(float(max_copies))
    held = sizes.where("size > 0").withColumn("words", F.col("n") * F.col("size"))
    sources = held.groupBy("source_key").agg(
        F.sum("words").alias("words"), F.sum(F.col("words") * F.col("prior")).alias("mass"), F.min("size").alias("least"),
        F.max(F.log(most / F.col("prior")) / F.col("size")).alias("high"))  # there all documents have the most copies
    low = F.least(F.lit(0.0), F.log(F.col("target") / F.col("mass")) / F.col("least"))
    full = F.col("target") >= most * F.col("words") * (1 - 1e-12)
    state = targets.join(sources, "source_key").select(
        "source_key", "target", low.alias("low"), "high",
        F.when(full, F.col("high")).otherwise(F.greatest(low, F.least("high", F.lit(0.0)))).alias("tilt"))
    for _ in range(max_rounds):
        rate = F.col("prior") * F.exp(F.col("tilt") * F.col("size"))
        measured = held.select("source_key", "prior", "size", "words").join(state, "source_key").groupBy("source_key").agg(
            *(F.first(c).alias(c) for c in ("target", "low", "high", "tilt")),
            F.sum(F.col("words") * F.least(rate, most)).alias("taken"),
            F.sum(F.when(rate < most, F.col("words") * F.col("size") * rate).otherwise(0.0)).alias("slope"))
        over = F.col("taken") > F.col("target")
        bounded = measured.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt"))).withColumn(
            "high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
        step = F.col("tilt") - F.log(F.col("taken") / F.col("target")) * F.try_divide("taken", "slope")
        met = F.abs(F.col("taken") - F.col("target")) <= tolerance * F.greatest("target", F.lit(1.0))
        state = store(bounded.select(
            "source_key", "target", "low", "high", met.alias("met"),
            F.when(met, F.col("tilt")).when((step > F.col("low")) & (step < F.col("high")), step)
            .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt")), "mix_tilts")
        if state.where("not met").isEmpty():
            break
    # Sums differ in their last digits from run to run; rounded tilts don't.
    return state.select("source_key", "target", F.round("tilt", 12).alias("tilt"))


def _whole_copies(sizes: DataFrame, rates: DataFrame, max_copies: int) -> DataFrame:
    """Copies taken together from each group of documents of equal (source_key, prior, size).

    Going from the largest documents to the smallest, copies follow the running sum of rates. What
    a source then lacks or has too much, at most about one large document, is made good with smaller
    ones, largest first. This step sees one entry per distinct size of a source, whatever its documents
    and priors: a corpus has at most about the square root of twice its words of those.
    """
    rate = F.least(F.col("prior") * F.exp(F.coalesce("tilt", F.lit(0.0)) * F.col("size")), F.lit(float(max_copies)))
    groups = sizes.join(rates, "source_key", "left").withColumn("expected", F.col("n") * rate)
    downward = Window.partitionBy("source_key").orderBy(F.desc("size"), "prior").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum("expected").over(downward)
    groups = groups.withColumn("copies", F.least(
        F.floor(F.round(running, 6) + 0.5) - F.floor(F.round(running - F.col("expected"), 6) + 0.5),
        F.col("n") * max_copies).cast("long"))
    by_size = groups.where("size > 0").groupBy("source_key", "size").agg(
        F.first("target").alias("target"), F.sum("n").alias("n"), F.sum("copies").alias("copies"))
    by_source = by_size.groupBy("source_key").agg(
        F.round(F.first("target")).cast("long").alias("goal"), F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.sort_array(F.collect_list(F.struct("size", "n", "copies")), asc=False).alias("entries"))

    def mend(state: Column, entry: Column) -> Column:
        left = state["left"]
        free = F.when(left > 0, entry["n"] * max_copies - entry["copies"]).otherwise(entry["copies"])
        moved = F.least(F.floor(F.abs(left) / entry["size"]), free).cast("long") * F.signum(left).cast("long")
        change = F.struct(entry["size"].alias("size"), moved.alias("moved"))
        return F.struct((left - moved * entry["size"]).alias("left"),
                        F.when(moved != 0, F.concat(state["changes"], F.array(change))).otherwise(state["changes"])
                        .alias("changes"))

    nothing = F.struct((F.col("goal") - F.col("taken")).alias("left"),
                       F.array().cast("array<struct<size:bigint,moved:bigint>>").alias("changes"))
    changes = by_source.select("source_key", F.explode(F.aggregate("entries", nothing, mend)["changes"]).alias("change"))
    # Documents of one size but different priors share a change in order of their priors, each as far as it can.
    moved = F.coalesce("moved", F.lit(0))
    free = F.when(moved > 0, F.col("n") * max_copies - F.col("copies")).otherwise(F.col("copies"))
    earlier = Window.partitionBy("source_key", "size").orderBy("prior").rowsBetween(Window.unboundedPreceding, -1)
    own = F.least("free", F.greatest(F.abs(moved) - F.coalesce(F.sum("free").over(earlier), F.lit(0)), F.lit(0)))
    return groups.join(changes.select("source_key", "change.*"), ["source_key", "size"], "left").withColumn("free", free).select(
        "source_key", "size", "prior", "n", (F.col("copies") + own * F.signum(moved).cast("long")).alias("copies"))


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
               text: str = "text", source: str = "source", doc_id: str = "doc_id", prior: str | None = None) -> DataFrame:
    """``docs`` with size (words), source_size, target and copies (how often the mix takes the row).

    ``prior`` may name a column of positive preferred rates; without it each document counts once. Equal documents share copies by a hash of their id, so reruns agree. Null and empty texts
    have size 0 and change no total. A null source is a source. Columns of the result's names are replaced.
    """
    own = ("size", "source_size", "target", "copies")
    given = [c for c in docs.columns if c not in own]
    sized = docs.select(
        F.struct(*given).alias("row_"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        _key(F.col(source)).alias("source_key"), (F.col(prior).cast("double") if prior else F.lit(1.0)).alias("prior"),
        F.xxhash64(doc_id, text).alias("lot")).withColumn("part", F.pmod("lot", F.lit(SPREAD)))
    parts = store(sized.groupBy("source_key", "source", "prior", "size", "part")
                  .agg(F.count("*").alias("n")), "mix_sizes")
    words = F.col("size") * F.col("n")
    sources = parts.groupBy("source").agg(F.sum(words).alias("source_size"))
    targets = store(source_targets(sources, weights, share, max_copies).withColumn("source_key", _key(F.col("source"))),
                    "mix_targets")
    sizes = store(parts.groupBy("source_key", "prior", "size").agg(F.sum("n").alias("n")), "mix_groups")
    groups = _whole_copies(sizes, balance(sizes, targets.select("source_key", "target"), max_copies), max_copies)
    # Of a group's n documents each takes copies div n, and the first copies mod n of them one more.
    group = ["source_key", "prior", "size"]
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        parts.select(*group, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
        .join(groups, group).join(targets.select("source_key", "source_size", "target"), "source_key")
        .select(*group, "part", "source_size", "target", F.expr("copies div n").alias("each"),
                (F.expr("copies % n") - F.col("earlier")).alias("more"))
    )
    nth = F.row_number().over(Window.partitionBy(*group, "part").orderBy("lot"))
    return (
        sized.join(shares, [*group, "part"])
        .withColumn("copies", F.col("each") + F.when(nth <= F.col("more"), 1).otherwise(0))
        .select("row_.*", *own)
    )


def mixed(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", prior: str | None = None,
          **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_copies`` takes it, all columns unchanged.

    An empty table gives an empty mix.
    """
    read = {"text_": text, "source_": source, "id_": doc_id} | ({"prior_": prior} if prior else {})
    packed = docs.select(F.struct(*docs.columns).alias("whole_"), *(F.col(c).alias(name) for name, c in read.items()))
    taken = mix_copies(packed, text="text_", source="source_", doc_id="id_", prior="prior_" if prior else None, **how)
    return taken.select("whole_", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("whole_.*")
