"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end. The mix takes a source's target
number of words from that line, starting over when the source is used up. It is a sequence
of slots. Slot ``i`` takes the point ``frac(i * golden ratio)`` and maps it through the
sources' cumulative shares, which spreads every source evenly over the whole sequence. A
source's slots share out its target in the order of the line, so the words it gives add up
to its target however long the slots are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklift.llm.ranks import hash_bucket, stored, with_running
from tracklift.operators.lookup import lookup_join

WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = 0.6180339887498949
_CELLS = 1024
SLOTS = 1 << 17


def target_words(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row for each source.

    Sources in code-point order, null last, have the given weights in turn and split
    ``share`` times all words by weight. No source gets more than ``repeats`` times its
    size; what is over goes to the others by weight.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    # Sources in the order in which a rising level of words per weight fills them up.
    filled = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(filled), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(filled), F.lit(0))))
    return (sizes.withColumn("_weight", weight).withColumn("_full", F.col("source_size") * F.lit(repeats))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_full") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(everything))
            .withColumn("target", F.coalesce(F.least("_full", F.col("_level") * F.col("_weight")), F.col("_full")))
            .drop("_weight", "_full", "_level"))


def schedule(sources: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source``, and the words from ``start`` to ``stop``.

    Words are counted along the source's line, on and on when it starts over. The sequence
    has ``slots`` slots at any input size. A source too small for any point to fall on it
    shares a slot that its name decides.
    """
    up_to = Window.orderBy(F.col("source").asc_nulls_last())
    cut = (sources.where("source_size > 0").withColumn("_words", F.round("target").cast("long")).where("_words > 0")
           .withColumn("_all", F.sum("_words").over(Window.partitionBy()))
           .withColumn("_high", F.sum("_words").over(up_to) / F.col("_all"))
           .withColumn("_low", F.coalesce(F.lag("_high").over(up_to), F.lit(0.0))))
    cells = cut.select("source", "_low", "_high", F.explode(F.sequence(
        F.floor(F.col("_low") * _CELLS), F.floor(F.col("_high") * _CELLS))).alias("_cell"))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), (F.col("id") * _GOLDEN % 1).alias("_x"))
    hit = (points.withColumn("_cell", F.floor(F.col("_x") * _CELLS)).join(cells, "_cell")
           .where("_x >= _low and _x < _high").select(F.col("source").alias("_name"), "slot"))
    of_source = Window.partitionBy("source")
    return (cut.join(hit, F.col("source").eqNullSafe(F.col("_name")), "left")
            .withColumn("slot", F.coalesce("slot", F.pmod(F.xxhash64("source"), F.lit(slots))))
            .withColumns({"_rank": F.row_number().over(of_source.orderBy("slot")), "_of": F.count("*").over(of_source)})
            .select("slot", "source", F.expr("((_rank - 1) * _words) div _of").alias("start"), F.expr("(_rank * _words) div _of").alias("stop")))


def mix_documents(docs: DataFrame, source: Column, size: Column, key: list[Column], weights: tuple[int, ...] = (3, 1, 2),
                  share: float = 1.5, slots: int = SLOTS, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``slot``.

    ``taken`` is the number of words that the source's slots take from the document, and
    ``slot`` the slot that the document begins in, its place in the mix; null if nothing is
    taken. ``size`` is the document's number of words; empty documents are never taken. No
    document is taken more than twice. A null source is a source of its own. ``key`` should
    tell rows apart; rows alike in it are interchangeable. Columns with the added names are
    replaced; all others are kept.
    """
    named = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))       # null is a name too
    rows = (docs.withColumns({"_source": source, "_size": size, "_order": F.xxhash64(F.lit(seed), *key)})
            .drop("size", "source_size", "target", "taken", "slot"))
    sizes = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"))
    sources = target_words(sizes, weights, share)
    # Each block of a source's line belongs to one of its slots, by rank.
    blocks = stored(schedule(sources, slots).withColumn("_name", named(F.col("source"))).select(
        "_name", F.expr("row_number() over (partition by _name order by start, slot) - 1").alias("_block"), "slot", "start", "stop"))
    given = blocks.groupBy("_name").agg(F.max("stop").alias("_given"), F.count("*").alias("_blocks"))
    facts = sources.select(named(F.col("source")).alias("_name"), "source_size", "target").join(given, "_name", "left").fillna(0, ["_given", "_blocks"])
    line = with_running(rows, ["_source"], hash_bucket(F.col("_order")), [F.col("_order")], _begin=F.col("_size"))
    line = lookup_join(line.withColumn("_name", named(F.col("_source"))), stored(facts), "_name").withColumn("_end", F.col("_begin") + F.col("_size"))
    # Words taken from the line before a position, on the first and on the second way along it.
    before = lambda at: F.least(F.col(at), F.col("_given")) + F.least(F.col(at), F.greatest(F.lit(0), F.col("_given") - F.col("source_size")))
    line = line.withColumns({"size": F.col("_size"), "taken": before("_end") - before("_begin")})
    # Block b ends at (b + 1) * given / blocks, rounded down, so this is the block that holds the first word.
    place = line.withColumn("_block", F.when(F.col("taken") > 0, F.expr("((_begin + 1) * _blocks - 1) div _given")).cast("int"))
    return (place.join(blocks.select("_name", "_block", "slot"), ["_name", "_block"], "left")
            .drop("_source", "_size", "_order", "_begin", "_end", "_name", "_given", "_blocks", "_block"))


def repeat_to_mix(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as the mix takes them.

    Documents stay whole: each appears as many times as the words taken from it fill it,
    rounded, so up to twice. Texts without words never appear.
    """
    held = docs.select(F.struct("*").alias("_doc"))
    size = F.coalesce(F.regexp_count(F.col("_doc")[text_col], F.lit(WORD)), F.lit(0)).cast("long")
    mixed = mix_documents(held, F.col("_doc")[source_col], size, [F.col("_doc")[id_col], F.col("_doc")[text_col]], **options)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return mixed.where((F.col("size") > 0) & (times > 0)).select("_doc", F.explode(F.sequence(F.lit(1), times))).select("_doc.*")
