"""Remove lines that repeat, exactly or nearly, across a text collection.

Lines are compared by the Jaccard similarity of their character shingles.
Lines that share a MinHash band are compared, the exact similarity decides, and
connected lines form a group of which the first occurrence stays. Only DataFrame functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.components import components
from payscope.llm.shared import written

SHINGLE = 8
BANDS, ROWS = 8, 3
#: So many neighbouring shingles are hashed in one row.
STEP = 8
#: Sketches have so many words of 64 bits (a power of two).
SKETCH = 64
#: A band that spans several groups has so many hubs, and is then compared in blocks of about so many lines.
HUBS, BLOCK = 8, 1000


def shingle_hashes(lines: DataFrame) -> DataFrame:
    """Rows (line, h0, h1, ...) with the hashes of every shingle of each line, ``STEP`` neighbours to a row.

    Positions are exploded and cut from bytes, which stays in generated code; an
    array function would be many times slower. Of a shingle with characters of
    several bytes, the first ``SHINGLE`` bytes are hashed. The last shingle fills
    up the last row, and null stands where no character begins.
    """
    text = F.lower("content")
    last = F.octet_length(text) - F.octet_length(F.substring(text, -SHINGLE, SHINGLE)) + 1
    wide = lines.select("line", text.cast("binary").alias("wide"), last.alias("last"),
                        (F.octet_length(text) == F.char_length(text)).alias("plain"))

    def hashed(i: int) -> Column:
        at = F.least(F.col("at") + i, "last")
        inside = F.substring("wide", at, F.lit(1)).between(F.lit(b"\x80"), F.lit(b"\xbf"))
        return F.when(F.col("plain") | ~inside, F.hash(F.substring("wide", at, F.lit(SHINGLE)))).alias(f"h{i}")

    return (wide.select("line", "wide", "plain", "last", F.explode(F.sequence(F.lit(1), "last", F.lit(STEP))).alias("at"))
            .select("line", *map(hashed, range(STEP))))


def shingle_set(line: Column) -> Column:
    """The different shingles of a line as 64-bit hashes.

    With four bytes for each character, a shingle is found without counting
    characters. The array of one binds these bytes, so they are made once.
    """
    wide = F.array(F.encode(F.lower(line), "UTF-32"))
    return F.array_distinct(F.transform(wide, lambda w: F.transform(
        F.sequence(F.lit(0), F.shiftright(F.octet_length(w), 2) - SHINGLE),
        lambda i: F.xxhash64(F.substring(w, 4 * i + 1, F.lit(4 * SHINGLE)))))[0])


def occurrences(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """Every line of at least ``least_chars`` characters: document, id, place, hash and content."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return (source.select("doc_id", F.xxhash64("doc_id", "text").alias("document"),
                          F.posexplode(F.split("text", "\n")).alias("line_no", "content"))
            .withColumn("content", F.trim("content"))
            .where(F.length("content") >= least_chars)
            .withColumn("line", F.xxhash64("content")))


def line_bands(lines: DataFrame) -> DataFrame:
    """(line, band) for every band of MinHash values that at least two lines share.

    Each MinHash takes the shingle hash nearest to its own constant, which is
    the least one after an exclusive or.
    """
    constants = [((i * 0x9E3779B1 + 0x7F4A7C15) & 0xFFFFFFFF) - (1 << 31) for i in range(BANDS * ROWS)]
    least = shingle_hashes(lines).groupBy("line").agg(*(
        F.min(F.least(*(F.col(f"h{k}").bitwiseXOR(F.lit(c)) for k in range(STEP)))).alias(f"m{i}")
        for i, c in enumerate(constants)))
    # Counting and joining bands both use this one shuffle.
    bands = least.select("line", F.explode(F.array(*(
        F.xxhash64(F.lit(b), *(f"m{b * ROWS + r}" for r in range(ROWS))) for b in range(BANDS)))).alias("band")) \
        .repartition("band")
    shared = bands.groupBy("band").agg(F.min("line").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return written(bands.join(shared, "band"), "shared_bands")


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b: line hashes) whose shingles have at least this Jaccard similarity."""
    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("content").alias("x")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("content").alias("y")), "b"))
    # Arrays of one bind the two sets and their sizes, which are then computed once for each pair.
    sets = F.array(F.struct(shingle_set(F.col("x")).alias("x"), shingle_set(F.col("y")).alias("y")))
    sizes = F.transform(sets, lambda s: F.struct(F.size(F.array_intersect(s["x"], s["y"])).alias("common"),
                                                 (F.size(s["x"]) + F.size(s["y"])).alias("total")))
    return both.where(F.exists(sizes, lambda n: n["common"] >= F.lit(similarity) * (n["total"] - n["common"]))) \
        .select("a", "b")


def sketches(texts: DataFrame) -> DataFrame:
    """(line, size, s0, s1, ...): the number of shingles, and for each bit whether an odd number of them falls on it."""
    word = F.shiftrightunsigned("h", 6).bitwiseAND(F.lit(SKETCH - 1)).cast("int").alias("word")
    # First a row for each word, so that a shingle updates one value and not all of them.
    words = (texts.repartition("line").select("line", F.explode(shingle_set(F.col("content"))).alias("h"))
             .select("line", word, "h")
             .groupBy("line", "word").agg(F.bit_xor(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits"),
                                          F.count("*").alias("n")))
    return words.groupBy("line").agg(F.sum("n").alias("size"), *(
        F.bit_or(F.when(F.col("word") == i, F.col("bits")).otherwise(F.lit(0).cast("long"))).alias(f"s{i}")
        for i in range(SKETCH)))


def may_be_similar(similarity: float) -> Column:
    """Whether the sketches of x and y allow this similarity: they never differ in more bits than the sets in shingles."""
    apart = sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(SKETCH)), F.lit(0))
    return apart * (1 + similarity) <= (F.col("x.size") + F.col("y.size")) * (1 - similarity) + 1e-6


def open_bands(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """The lines of bands that still span several groups, with ``most``, the group of a line taken at random."""
    placed = (bands.where("n > 2").join(groups.withColumnRenamed("id", "line"), "line", "left")
              .select("band", "line", "n", F.coalesce("component", "line").alias("component")))
    split = (placed.groupBy("band").agg(F.min("component").alias("first"), F.max("component").alias("last"),
                                        F.min_by("component", F.xxhash64("line", "band")).alias("most"))
             .where("first < last").select("band", "most"))
    return placed.join(split, "band")


def hub_pairs(lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs of each line with up to ``HUBS`` lines of its band, so far as sketches allow similarity."""
    part = F.pmod(F.xxhash64("line", "band"), F.lit(HUBS))
    hubs = (lines.groupBy("band", part.alias("part")).agg(F.min("line").alias("line"))
            .join(lines, ["band", "line"]).drop("part"))
    return (lines.alias("x").join(hubs.alias("y"), (F.col("x.band") == F.col("y.band"))
                                  & (F.col("x.component") != F.col("y.component")) & may_be_similar(similarity))
            .select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b")).distinct())


def block_pairs(lines: DataFrame, similarity: float) -> DataFrame:
    """All pairs of lines that share a band, but no group, and whose sketches allow similarity.

    A band is cut into blocks of about ``BLOCK`` lines, and each pair of blocks
    is joined by itself, so no task depends on the size of a band.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    cut = lines.withColumn("block", F.pmod("line", blocks))
    x = cut.where("component <> most").withColumn("i", F.col("block")).withColumn("j", F.explode(every)).alias("x")
    y = cut.withColumn("j", F.col("block")).withColumn("i", F.explode(every)).alias("y")
    once = (F.col("y.component") == F.col("y.most")) | (F.col("x.line") < F.col("y.line"))
    return (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.i") == F.col("y.i"))
                   & (F.col("x.j") == F.col("y.j")) & (F.col("x.component") != F.col("y.component"))
                   & once & may_be_similar(similarity))
            .select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b")).distinct())


def similar_groups(lines: DataFrame, similarity: float) -> DataFrame:
    """(id, component) of the line hashes that are linked by similarity.

    Every line of a band is compared with the band's least. Where that leaves
    several groups, lines are compared with more hubs, which joins the large
    groups, and then all that remain apart with each other.
    """
    bands = line_bands(lines)
    texts = written(lines.select("line", "content").join(bands.select("line").distinct(), "line", "left_semi")
                    .groupBy("line").agg(F.min("content").alias("content")), "candidates")
    pairs = written(bands.where("hub < line").select(F.col("hub").alias("a"), F.col("line").alias("b")).distinct(),
                    "pairs")
    links = written(similar_pairs(pairs, texts, similarity), "links")
    groups = written(components(links), "groups")
    apart = written(open_bands(bands, groups), "open_bands")
    if apart.isEmpty():
        return groups
    marks = written(sketches(texts.join(apart.select("line").distinct(), "line", "left_semi")), "sketches")
    for further in (hub_pairs, block_pairs):
        pairs = written(further(apart.join(marks, "line"), similarity), "further_pairs")
        more = written(similar_pairs(pairs, texts, similarity), "further_links")
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = written(components(links), "groups")
            apart = written(open_bands(bands, groups), "open_bands")
    return groups


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   similarity: float = 0.8, least_chars: int = 20) -> DataFrame:
    """Every line that repeats an earlier one, and the line that stays for it.

    Returns document (a hash of id and text), doc_id, line_no, kept_doc_id and
    kept_line_no. The first line by doc_id and line number stays. Lines under
    ``least_chars`` characters, blank ones included, are never listed, nor are
    null texts. Rows equal in id and text count as one document.
    """
    if least_chars < SHINGLE:
        raise ValueError(f"lines need at least {SHINGLE} characters to be compared")
    lines = occurrences(docs, id_col, text_col, least_chars)
    groups = similar_groups(lines, similarity).withColumnRenamed("id", "line")
    placed = written(lines.select("document", "doc_id", "line_no", "line").distinct()
                     .join(groups, "line", "left")
                     .select("document", "doc_id", "line_no", F.coalesce("component", "line").alias("component")),
                     "placed")
    first = (placed.groupBy("component")
             .agg(F.min(F.struct("doc_id", "document", "line_no")).alias("kept"), F.count("*").alias("n"))
             .where("n > 1"))
    return (placed.join(first, "component")
            .where((F.col("document") != F.col("kept.document")) | (F.col("line_no") != F.col("kept.line_no")))
            .select("document", "doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.line_no").alias("kept_line_no")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts; all rows and other columns stay.

    A document all of whose lines repeat others keeps its row with an empty text.
    """
    gone = (repeated_lines(docs, id_col, text_col, **options).groupBy("document")
            .agg(F.collect_set("line_no").alias("gone")))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("document"))
    text = F.array_join(F.filter(F.transform(F.split(f"row.{text_col}", "\n"), lambda line, i: F.when(
        F.array_contains("gone", i), None).otherwise(line)), lambda line: line.isNotNull()), "\n")
    return keyed.join(gone, "document", "left").select(*(
        (F.when(F.col("gone").isNull(), F.col(f"row.{c}")).otherwise(text).alias(c) if c == text_col
         else F.col("row")[c].alias(c)) for c in docs.columns))
