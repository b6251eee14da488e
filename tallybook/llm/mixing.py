"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end as one stream of
words, cut into blocks of equal length. The mix is a sequence of slots. Slot
``i`` takes the point ``frac((i + 1) * golden ratio)`` and belongs to the source
whose stretch of the cumulative weights holds that point, so every stretch of
the mix has the sources in nearly their target shares. The r-th slot of a source
takes its r-th block, starting over when the blocks are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.llm.common import running_sum, sized, stored, words

GOLDEN = 0.6180339887498949
# Documents of a source per part of its shuffled stream, and slots per part of
# the schedule: what one task orders at a time.
PART_ROWS = 1 << 16
# The cumulative weights are searched in about this many cells.
CELLS = 4096
# Where a word follows white space, in texts that start with a word.
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def target_sizes(sources: DataFrame, max_repeat: float) -> DataFrame:
    """Split the total size over the sources by ``weight``.

    No source gets more than ``max_repeat`` times its ``source_size``; what it
    cannot take is shared by the others, again by weight. Sources are taken in
    the order in which they reach that limit: the level ``target / weight`` of
    those that stay below it is the largest of the levels left after each.
    """
    limit = F.col("source_size") * F.lit(max_repeat)
    by_limit = Window.orderBy(limit / F.col("weight"), "weight", "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    return (sources.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(every))
            .withColumn("target", F.least(limit, F.col("_level") * F.col("weight")).cast("double"))
            .drop("_level"))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``cycle`` and over again, by source name with null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (rank - 1) % cycle + 1)


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no``, ``block``, ``words_taken``.

    ``sources`` has ``source_no``, ``source_size`` and ``target``. A source has
    ``n_blocks`` blocks of ``source_size / n_blocks`` words. It gets as many slots
    as its target fills; the last one takes only the words still missing. Slots
    drawn beyond that are dropped, and those that the points leave a source
    short of (a handful) come at the end. So slots are distinct and give the
    order, but some numbers are left out.
    """
    spark = sources.sparkSession
    plan = (sources.where("source_size > 0")
            .withColumn("want", F.floor(F.col("target") + 1e-6))
            .withColumn("n_blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("epochs", F.floor(F.col("want") / F.col("source_size")))
            .withColumn("rest", F.col("want") - F.col("epochs") * F.col("source_size"))
            .withColumn("slots", F.col("epochs") * F.col("n_blocks")
                        + F.ceil(F.col("rest") * F.col("n_blocks") / F.col("source_size"))))
    up_to = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    plan = stored(plan.withColumn("hi", F.sum("slots").over(up_to)).withColumn("lo", F.col("hi") - F.col("slots")), "mix-plan")
    total = plan.agg(F.coalesce(F.max("hi"), F.lit(0))).first()[0]
    width = max(1, total // CELLS)

    # Both sides meet in cells of the weight line, then the stretch decides.
    stretches = plan.where("slots > 0").select("source_no", "lo", "hi", F.explode(
        F.sequence(F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width))).alias("cell"))
    point = (F.col("slot") + 1) * F.lit(GOLDEN)
    drawn = (spark.range(total).withColumnRenamed("id", "slot")
             .withColumn("at", F.floor((point - F.floor(point)) * F.lit(total)))
             .withColumn("cell", F.floor(F.col("at") / width))
             .join(sized(stretches), "cell").where("at >= lo AND at < hi")
             .select("slot", "source_no", F.floor(F.col("slot") / PART_ROWS).alias("part"), F.lit(1).alias("one")))
    ranked = running_sum(drawn, ["source_no"], ["slot"], "part", "one", "rank").select("slot", "source_no", "rank")
    got = drawn.groupBy("source_no").agg(F.count("*").alias("got"))
    short = (plan.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots")
             .select("source_no", "lo", F.explode(F.sequence("got", F.col("slots") - 1)).alias("rank"))
             .select((F.lit(total) + F.col("lo") + F.col("rank")).alias("slot"), "source_no", "rank"))
    block = F.col("rank") % F.col("n_blocks")
    left = F.col("rest") - block_start(block, F.col("source_size"), F.col("n_blocks"))
    length = (block_start(block + 1, F.col("source_size"), F.col("n_blocks"))
              - block_start(block, F.col("source_size"), F.col("n_blocks")))
    return (ranked.union(short).join(plan, "source_no").where("rank < slots")
            .select("slot", "source_no", block.alias("block"),
                    F.when(F.floor(F.col("rank") / F.col("n_blocks")) < F.col("epochs"), length)
                    .otherwise(F.greatest(F.lit(0), F.least(left, length))).alias("words_taken")))


def block_start(block: Column, size: Column, n_blocks: Column) -> Column:
    """First word of a block when ``size`` words are cut into ``n_blocks`` equal blocks."""
    whole, extra = F.floor(size / n_blocks), size % n_blocks
    return block * whole + F.least(block, extra)


def lay_out(docs: DataFrame, max_repeat: int, block_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each document's place in the stream of its source, and the slots of the mix.

    ``docs`` has ``row``, a number of its own for every document.
    """
    sizes = stored(docs.select("row", "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffle")), "mix-sizes")
    sources = cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")))
    sources = stored(target_sizes(sources, float(max_repeat))
                     .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))),
                     "mix-sources")
    known = sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target", "n_docs",
                           F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).alias("n_blocks"))
    rows = (sizes.join(sized(known), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("part", F.pmod(F.shiftright("shuffle", 20), F.ceil(F.col("n_docs") / PART_ROWS))))
    placed = running_sum(rows, ["source_no"], ["shuffle", "doc_id"], "part", "size", "first_word")
    return placed.drop("part", "shuffle", "n_docs"), stored(schedule(sources, block_words), "mix-slots")


def blocks_of() -> Column:
    """The blocks that a placed document lies in; null if it has no words."""
    # Blocks that one word more was given to come first.
    whole, longer = F.floor(F.col("source_size") / F.col("n_blocks")), F.col("source_size") % F.col("n_blocks")

    def block_of(word: Column) -> Column:
        return F.when(word < longer * (whole + 1), F.floor(word / (whole + 1))).otherwise(
            longer + F.floor((word - longer * (whole + 1)) / F.greatest(F.lit(1), whole)))

    first = F.col("first_word")
    return F.when(F.col("size") > 0, F.sequence(block_of(first), block_of(first + F.col("size") - 1)))


def stretch(block: Column) -> tuple[Column, Column, Column]:
    """What a placed document has in a block: offset in the block, start in the document, length."""
    at = block_start(block, F.col("source_size"), F.col("n_blocks")) - F.col("first_word")
    end = block_start(block + 1, F.col("source_size"), F.col("n_blocks")) - F.col("first_word")
    start = F.greatest(at, F.lit(0))
    return start - at, start, F.least(end, F.col("size")) - start


def dealt(docs: DataFrame, max_repeat: int, block_words: int, seed: int) -> DataFrame:
    """The mix as in ``mix_sources``, and a row of length 0 for what it leaves out."""
    numbered = docs.select("doc_id", "source", "text").withColumn("row", F.monotonically_increasing_id())
    placed, slots = lay_out(numbered, max_repeat, block_words, seed)
    offset, start, length = stretch(F.col("block"))
    # Every slot takes its block whole, but for the last one of a source.
    taken = F.greatest(F.lit(0), F.least(length, F.col("words_taken") - offset))
    return (placed.withColumn("block", F.explode_outer(blocks_of()))
            .join(sized(slots), ["source_no", "block"], "left")
            .select("row", "doc_id", "source", "size", "source_size", "target", "slot", offset.alias("offset"), start.alias("start"),
                    F.when(F.col("slot").isNull(), 0).otherwise(taken).cast("long").alias("length")))


def mix_sources(docs: DataFrame, max_repeat: int = 3, block_words: int = 1024, seed: int = 7) -> DataFrame:
    """The mix: which words of which document come where.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Sources weigh 1, 2, 3 and over again and share as many words as the corpus
    has, none more than ``max_repeat`` times its own.
    Returns ``slot``, ``offset`` (words before it in the slot), ``doc_id``,
    ``source``, ``start`` and ``length`` (words in the document). Read by ``slot``
    and ``offset``, the rows are the mix in order. A null or empty text gives
    nothing; a null source is a source of its own; a repeated ``doc_id`` is two
    documents. The same rows give the same result.
    """
    return (dealt(docs, max_repeat, block_words, seed).where("length > 0")
            .select("slot", "offset", "doc_id", "source", "start", "length"))


def words_taken(docs: DataFrame, max_repeat: int = 3, block_words: int = 1024, seed: int = 7) -> DataFrame:
    """How many words of each document the mix of ``mix_sources`` takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words of its source in the mix), ``taken`` (words of the document in the
    mix, repeats counted), also for documents that the mix leaves out.
    """
    return (dealt(docs, max_repeat, block_words, seed)
            .groupBy("row", "doc_id", "source", "size", "source_size", "target").agg(F.sum("length").alias("taken"))
            .drop("row"))


def first_words(text: Column, length: Column) -> Column:
    """The first words of a text that starts with a word, with the white space between them."""
    return F.array_join(F.slice(F.split(text, WORD_START), F.lit(1), length.cast("int")), "")


def mix_texts(docs: DataFrame, max_repeat: int = 3, block_words: int = 1024, seed: int = 7) -> DataFrame:
    """The mix of ``mix_sources`` as documents, in order.

    Every row is a stretch of a document that a slot takes: ``text`` goes from
    its first to its last word, and the other columns of ``docs`` are repeated.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-documents")
    placed, slots = lay_out(numbered.select("doc_id", "source", "text", F.col("_row").alias("row")), max_repeat, block_words, seed)
    placed = placed.where("size > 0").select(F.col("row").alias("_row"), "source_no", "source_size", "n_blocks", "first_word", "size")

    def part(all_words: Column, block: Column) -> Column:
        offset, start, length = stretch(block)
        text = F.array_join(F.slice(all_words, (start + 1).cast("int"), length.cast("int")), "")
        return F.struct(block.alias("block"), offset.alias("offset"), length.alias("length"), text.alias("text"))

    # Each text is split once, as the element of an array, and cut into its blocks.
    all_words = F.split(F.ltrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), WORD_START)
    parts = F.transform(F.array(all_words), lambda w: F.transform(blocks_of(), lambda block: part(w, block)))[0]
    others = [c for c in docs.columns if c != "text"]
    cut = (numbered.select("_row", "text", F.struct(*others).alias("_doc")).join(placed, "_row")
           .select("source_no", "_doc", F.explode(parts).alias("_part"))
           .select("source_no", "_doc", "_part", F.col("_part.block").alias("block")))
    taken = F.least(F.col("_part.length"), F.col("words_taken") - F.col("_part.offset"))
    text = F.when(taken < F.col("_part.length"), first_words(F.col("_part.text"), taken)).otherwise(F.col("_part.text"))
    return (cut.join(sized(slots), ["source_no", "block"]).where(taken > 0).orderBy("slot", "_part.offset")
            .select(*[F.btrim(text, F.lit(" \t\n\x0b\f\r")).alias(c) if c == "text" else F.col(f"_doc.{c}") for c in docs.columns]))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole ``documents`` table: words taken of each document."""
    return words_taken(spark.read.parquet(f"{folder}/documents.parquet"))
