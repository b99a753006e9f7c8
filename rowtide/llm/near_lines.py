"""Lines that repeat an earlier line of the corpus, exactly or but for one character.

Equal lines are one line, known by the place where it stands first.  Two different lines are within one edit
(a character replaced, added or left out) only if they agree in their whole first or second half.  So a
line emits hashes of both halves, and only lines that share a half with another line go on.  Their other half
is narrowed to a small window in the same way.  The window emits its deletion neighbourhood: its hash with each
character left out in turn.  Lines with a neighbour in common meet; the edit distance is verified; and of two such lines the earlier one stays.

Grouping by a neighbour needs no pairs.  Lines that become equal by leaving out the same position differ in
that position only, so all of them are compared with the first.  A line that equals a longer one
with a character left out is compared with that one.

Lines of fewer than ``LEAST`` characters go only if they equal an earlier line, since short lines that differ
mean different things.  Blank lines always stay.  A null text stays null.
Rows with equal key and text count as one document that is listed more than once.  Documents without a key come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.session import run_dir
from rowtide.sinks import write_once

# The shortest line that is compared within one edit.
LEAST = 12
# Windows into which a differing half-line is cut.
FINE = 16
# Bits of the bitmaps that keep unneeded rows out of joins: one megabyte.
BITS = 1 << 23


def _window(text: Column, of: Column, i: Column, number: int) -> Column:
    """A hash of all but the ``i``-th of ``number`` windows of a text: (hash, before, after), the last
    two being the characters around the window.

    Two texts of one length that differ in one character agree outside the window that holds
    it.  To meet a text shorter by one character, a text also takes ``of``, the length that
    is cut into windows, one less than its own."""
    before = F.floor(i * of / number).cast("int")
    after = (of - F.floor((i + 1) * of / number)).cast("int")
    return F.struct(F.xxhash64(of, i, F.left(text, before), F.right(text, after)).alias("hash"),
                    before.alias("before"), after.alias("after"))


def _lengths(text: Column) -> list[Column]:
    return [F.length(text), F.greatest(F.length(text) - 1, F.lit(0))]


def _cut(rows: DataFrame, number: int) -> DataFrame:
    """``rows`` with each window ``w`` of their text, one row for a window."""
    return (rows.withColumn("_of", F.explode(F.array(*_lengths(F.col("text")))))
            .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(number - 1))))
            .withColumn("w", _window(F.col("text"), F.col("_of"), F.col("_i"), number)).drop("_of", "_i"))


def _inside(text: Column, window: Column) -> Column:
    return F.substr(text, window["before"] + 1, F.length(text) - window["before"] - window["after"])


def _likely(rows: DataFrame, column: str, few: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't in ``few``.

    A bitmap of fixed size says which hashes can occur, so a join with few rows doesn't have to
    shuffle all others.  Where many occur it lets more rows pass, never fewer."""
    def slot() -> Column:
        return F.pmod(F.col(column), F.lit(BITS))

    bits = few.select(slot().alias("s")).groupBy(F.bitmap_bucket_number("s").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("_bits"))
    at = F.bitmap_bit_position(slot())
    byte = F.conv(F.hex(F.substr("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(slot()) == F.col("_bucket"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))


def _met(rows: DataFrame, by: str) -> DataFrame:
    """The rows whose ``by`` another line has too, in the checkpoint folder."""
    shared = (rows.groupBy(by).agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b")
              .select(by).checkpoint())
    return _likely(rows, by, shared).join(shared, by).checkpoint()


def _neighbours(part: Column) -> Column:
    """Hashes of a text and of it with one character left out: (hash, role).

    Role 0: with the position, for texts of one length.  Role 1: without it, to meet a shorter text.  Role
    2: the text itself, to meet longer ones."""
    def without(i: Column) -> Column:
        return F.concat(F.left(part, i - 1), F.substr(part, i + 1))

    places = F.when(F.length(part) > 0, F.sequence(F.lit(1), F.length(part))).otherwise(
        F.array().cast("array<int>"))
    role = lambda hashed, number: F.struct(hashed.alias("hash"), F.lit(number).alias("role"))
    return F.concat(F.transform(places, lambda i: role(F.xxhash64(without(i), i), 0)),
                    F.array_distinct(F.transform(places, lambda i: role(F.xxhash64(without(i)), 1))),
                    F.array(role(F.xxhash64(part), 2)))


def _blank(line: Column) -> Column:
    return ~F.regexp_like(line, F.lit(r"\S"))


def _near(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Hashes of the lines that have an earlier line within one edit."""
    met = _met(lines.select("line", F.explode("halves").alias("half")), "half")
    # Only now is the text of these few lines fetched.
    wanted = (met.select("line").distinct().join(lines, "line").groupBy(
        F.col("place.key").alias("_key"), F.col("place.digest").alias("_digest"))
        .agg(F.collect_list(F.struct("line", "place")).alias("_wanted")))
    wanted = wanted.checkpoint()
    likely = _likely(texts, "_own", wanted.select(F.col("_digest").alias("_own")))
    found = (_of_document(likely, wanted).select(F.split("_text", "\n").alias("lines"),
                                                 F.explode("_wanted").alias("w"))
             .select("w.line", "w.place", F.get("lines", F.col("w.place.number")).alias("text"))).checkpoint()
    # The differing half is narrowed down to a small window, again by what is around it.
    halves = _met(_cut(found, 2).select("line", "place", F.col("w.hash").alias("half"),
                                         _inside(F.col("text"), F.col("w")).alias("text")), "half")
    small = _met(_cut(halves, FINE).select("line", "place", F.xxhash64("half", "w.hash").alias("around"),
                                           _inside(F.col("text"), F.col("w")).alias("part")), "around")
    member = F.struct("place", "line", "part")
    emitted = (small.distinct().withColumn("n", F.explode(_neighbours(F.col("part"))))
               .select("around", "line", "place", "part", "n.hash", "n.role"))
    groups = emitted.groupBy("around", "hash").agg(
        F.count("*").alias("members"),
        *[F.min(F.when(F.col("role") == role, member)).alias(f"first{role}") for role in range(3)])
    # Role 1 meets role 2 and the other way round.
    other = F.when(F.col("role") == 0, F.col("first0")).when(F.col("role") == 1, F.col("first2")) \
        .otherwise(F.col("first1"))
    return (emitted.join(groups.where("members > 1"), ["around", "hash"]).withColumn("other", other)
            .where(F.col("other.place") < F.col("place"))
            .where(F.levenshtein("part", "other.part", 1) == 1).select("line").distinct())


def _of_document(texts: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` joined with what was found for each document."""
    return texts.join(found, texts["_id"].eqNullSafe(found["_key"]) & (texts["_own"] == found["_digest"]), how)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that an earlier line equals or differs from by one edit.

    Earlier means in a document with a smaller key, or further up in the same one.  Adds ``n_lines`` and
    ``n_lines_removed``; columns of these names that ``docs`` already has are replaced."""
    texts = docs.withColumns({"_own": F.xxhash64(F.col(text)), "_id": F.col(key), "_text": F.col(text)}).drop(text)
    place = F.struct(F.col("_id").alias("key"), F.col("_own").alias("digest"), "number")
    every = (texts.select("_id", "_own", F.posexplode(F.split("_text", "\n")).alias("number", "line"))
             .where(~_blank(F.col("line"))))
    halves = F.array(*[_window(F.col("line"), of, F.lit(i), 2)["hash"]
                       for of in _lengths(F.col("line")) for i in range(2)])
    lines = (every.select(F.xxhash64("line", F.length("line")).alias("hash"), place.alias("place"),
                          F.when(F.length("line") >= LEAST, halves).alias("halves"))
             .groupBy(F.col("hash").alias("line")).agg(F.min("place").alias("place"),
                                                       F.first("halves").alias("halves")))
    lines = write_once(lines, run_dir(docs.sparkSession, "lines"))
    stay = (lines.join(_near(lines, texts), "line", "left_anti")
            .groupBy(F.col("place.key").alias("_key"), F.col("place.digest").alias("_digest"))
            .agg(F.collect_list("place.number").alias("_stay")))
    blank = F.filter(F.sequence(F.lit(0), F.size("_lines") - 1), lambda i: _blank(F.get("_lines", i)))
    order = F.sort_array(F.concat(F.coalesce("_stay", F.array().cast("array<int>")), blank))
    return (_of_document(texts, stay, "left")
            .withColumn("_lines", F.split("_text", "\n")).withColumn("_order", order)
            .withColumn(text, F.array_join(F.transform("_order", lambda i: F.get("_lines", i)), "\n"))
            .withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0)).cast("bigint"))
            .withColumn("n_lines_removed", F.coalesce(F.size("_lines") - F.size("_order"), F.lit(0)).cast("bigint"))
            .select(*docs.columns, *[c for c in ("n_lines", "n_lines_removed") if c not in docs.columns]))
