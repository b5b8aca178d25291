"""Document fingerprints from invertible Bloom lookup sketches of their paragraphs.

A text is cut into paragraphs, and long ones every ``PIECE_WORDS`` words; each piece has a 64-bit
digest. A sketch is a table of cells; every digest is added to one cell in each third of its
table, which keeps a count, the digests' exclusive or and that of their checksums. Subtracting
two sketches cell by cell cancels all that both texts share. What differs is then peeled off: a
cell left with a single digest reveals it, taking it out of its other cells lays bare the next.

When a sketch holds more differences than it can reveal, the comparison is tried again with
larger ones.

In Spark all of this is array functions. Adding the digests of two texts to one table of exclusive
ors subtracts their sketches, because what both share cancels itself. The digests are dealt to many
small tables by their value, so that the work grows with the length of a text and not its square.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.llm.columns import once
from orderwatch.operators.sequence import even_slices
from orderwatch.sources.staging import stage

PIECE_WORDS = 12
PIECES = rf"(?:[^\s]++[^\S\n]*+){{1,{PIECE_WORDS}}}+"
#: Cells of the smallest sketch, which is also a document's fingerprint.
CELLS = 24
#: Digests of two texts that are compared in one table.
PART = 8
#: Cells in each third of the tables tried in turn, for texts that are mostly alike and for others; 21 at most.
ALIKE, APART = (3, 5, 10, 20, 21), (6, 10, 20, 21)
MASK = (1 << 64) - 1


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's pieces; none for empty and null texts."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECES), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(F.rtrim(p))))


def _check(digest: int) -> int:
    return ((digest ^ (digest >> 31)) * 0x9E3779B97F4A7C15) & MASK


def _places(digest: int, third: int) -> tuple[int, int, int]:
    """A cell in each third of a table, from different bits of the digest."""
    return (digest >> 5) % third, third + (digest >> 23) % third, 2 * third + (digest >> 41) % third


def sketch(digests: Iterable[int], cells: int = CELLS) -> tuple[list[int], list[int], list[int]]:
    """Counts, digests and checksums of a table of ``cells`` cells, the latter two by exclusive or."""
    counts, sums, checks = [0] * cells, [0] * cells, [0] * cells
    for digest in digests:
        check = _check(digest)
        for at in _places(digest, cells // 3):
            counts[at] += 1
            sums[at] ^= digest
            checks[at] ^= check
    return counts, sums, checks


def peel(one: tuple[list[int], ...], other: tuple[list[int], ...]) -> set[int] | None:
    """The digests in only one of two sketches of equal size; None if the sketches are too small."""
    counts = [a - b for a, b in zip(one[0], other[0])]
    sums, checks = ([a ^ b for a, b in zip(x, y)] for x, y in zip(one[1:], other[1:]))
    found: set[int] = set()
    waiting = list(range(len(counts)))
    while waiting:
        at = waiting.pop()
        digest, sign = sums[at], counts[at]
        if abs(sign) != 1 or checks[at] != _check(digest) or digest in found:
            continue
        found.add(digest)
        for place in _places(digest, len(counts) // 3):
            counts[place] -= sign
            sums[place] ^= digest
            checks[place] ^= _check(digest)
            waiting.append(place)
    return None if any(counts) or any(sums) else found


def likeness(one: Collection[int], other: Collection[int]) -> float:
    """Shared digests over all digests, from subtracted sketches; 1 if both are empty.

    The first sketches hold a difference of a quarter of the digests; each retry doubles them.
    """
    both = len(one) + len(other)
    cells = max(CELLS, both // 8 * 3)
    while (apart := peel(sketch(one, cells), sketch(other, cells))) is None:
        cells *= 2
    return (both - len(apart)) / (both + len(apart)) if both else 1.0


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int"))


def _cells(number: Column, third: Column) -> Column:
    """One bit for each cell that a digest is added to, as ``_places`` numbers them."""
    one, two, three = (_bit(F.shiftrightunsigned(number, shift) % third + third * k) for k, shift in enumerate((5, 23, 41)))
    return one.bitwiseOR(two).bitwiseOR(three)


def fingerprint(digests: Column) -> Column:
    """Counts and digests of the smallest sketch, in hexadecimal."""
    entries = F.transform(digests, lambda d: F.struct(d.alias("digest"), _cells(d, F.lit(CELLS // 3)).alias("cells")))

    def written(held: Column) -> Column:
        total = F.aggregate(held, F.lit(0).cast("long"), lambda x, e: x.bitwiseXOR(e["digest"]))
        return F.concat_ws("-", F.lower(F.hex(F.size(held))), F.lower(F.hex(total)))

    bits = F.array(*[F.lit(1 << at).cast("long") for at in range(CELLS)])
    return once(entries, lambda entries: F.array_join(F.transform(bits, lambda bit: once(
        F.filter(entries, lambda e: e["cells"].bitwiseAND(bit) != 0), written)), " "))


def _cell(bit: Column, digest: Column, check: Column) -> Column:
    return F.struct(bit.alias("bit"), digest.alias("digest"), check.alias("check"))


def _added(table: Column, entries: Column) -> Column:
    """``table`` after adding every entry to its cells, which also takes out what they held of it."""
    return F.transform(table, lambda cell: F.aggregate(
        F.filter(entries, lambda e: e["cells"].bitwiseAND(cell["bit"]) != 0), cell,
        lambda c, e: _cell(c["bit"], c["digest"].bitwiseXOR(e["digest"]), c["check"].bitwiseXOR(e["check"]))))


def _peeled(digests: Column, third: Column) -> Column:
    """How many of ``digests`` occur once, from a table of 3 * ``third`` cells; null if it is too small."""
    def entry(digest: Column) -> Column:
        return once(F.xxhash64(digest, third), lambda check: F.struct(
            digest.alias("digest"), check.alias("check"), _cells(check, third).alias("cells")))

    def state(table: Column, found: Column, done: bool) -> Column:
        return F.struct(table.alias("table"), found.alias("found"), F.lit(done).alias("done"))

    def peel_singles(now: Column, _: Column) -> Column:
        singles = F.array_distinct(F.transform(
            F.filter(now["table"], lambda c: c["check"] == F.xxhash64(c["digest"], third)), lambda c: c["digest"]))
        return F.when(now["done"], now).otherwise(once(singles, lambda singles: F.when(
            F.size(singles) == 0, state(now["table"], now["found"], True)).otherwise(once(
                F.transform(singles, entry),
                lambda entries: state(_added(now["table"], entries), now["found"] + F.size(singles), False)))))

    nothing = F.lit(0).cast("long")
    empty = F.transform(F.sequence(F.lit(0), third * 3 - 1), lambda at: _cell(_bit(at), nothing, nothing))
    table = once(F.transform(digests, entry), lambda entries: _added(empty, entries))
    # Every round but the last takes out a digest, and a part has one more than PART at most.
    return F.aggregate(F.sequence(F.lit(0), F.lit(PART + 1)), state(table, F.lit(0), False), peel_singles,
                       lambda end: F.when(~F.exists(end["table"], lambda c: c["digest"] != 0), end["found"]))


def _differing(digests: Column, thirds: Sequence[int]) -> Column:
    """How many of the sorted ``digests`` occur once; the others occur twice."""
    def start(part: Column) -> Column:
        # Two equal digests stay together.
        at = part * PART
        return at + 1 + F.coalesce((F.get(digests, at - 1) == F.get(digests, at)).cast("int"), F.lit(0))

    def count(part: Column) -> Column:
        found = F.aggregate(F.array(*map(F.lit, thirds)), F.lit(None).cast("int"),
                            lambda found, third: F.coalesce(found, _peeled(part, third)))
        # Digests that share their cells in tables of every size are counted one by one.
        return F.coalesce(found, 2 * F.size(F.array_distinct(part)) - F.size(part))

    return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(digests) / PART).cast("int")), F.lit(0),
                       lambda total, part: total + once(F.slice(digests, start(part), start(part + 1) - start(part)), count))


def digest_likeness(one: Column, other: Column, thirds: Sequence[int] = APART) -> Column:
    """``likeness`` of two arrays of distinct digests."""
    def share(both: Column) -> Column:
        return once(_differing(both, thirds), lambda apart: (F.size(both) - apart) / (F.size(both) + apart))

    return once(F.sort_array(F.concat(one, other)), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(share(both)))


def with_next_text(documents: DataFrame, rows_per_slice: int = 512) -> DataFrame:
    """(doc_id, text, digests, next_text, next_digests) in ascending order of doc_id.

    The last document is followed by the first. Ids are cut into slices of about
    ``rows_per_slice`` documents; the first document of each slice also ends the one before, so
    that no task sees more than its slices. Documents without an id have no next one.
    """
    cut = even_slices(documents, "doc_id", rows_per_slice)
    sliced = documents.select("doc_id", "text", cut.alias("slice"))
    firsts = sliced.where("doc_id is not null").groupBy("slice").agg(F.min("doc_id").alias("first_id"))
    order = Window.orderBy("slice")
    # One row per slice.
    ends = stage(firsts.select("first_id", F.coalesce(
        F.lag("slice").over(order), F.max("slice").over(Window.partitionBy())).alias("ends")),
        "slice_ends", view=False)
    followers = (sliced.join(ends, sliced["doc_id"] == ends["first_id"])
                 .select("doc_id", "text", F.col("ends").alias("slice"), F.lit(True).alias("follows")))
    together = (sliced.withColumn("follows", F.lit(False)).unionByName(followers)
                .withColumn("digests", paragraph_digests(F.col("text"))))
    within = Window.partitionBy("slice").orderBy("follows", "doc_id", "text")
    return together.select(
        "doc_id", "text", "digests", "follows", F.lead("text").over(within).alias("next_text"),
        F.lead("digests").over(within).alias("next_digests")).where(~F.col("follows")).drop("follows")


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, the same with its last quarter overwritten, and compare.

    The last floor(n/4) characters are replaced by as many from the start of the next document
    (all of it if it is shorter). Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text and to the next
    document). Null texts are empty, repeated rows are documents of their own, other columns are
    ignored.
    """
    texts = with_next_text(documents).withColumns({
        "text": F.coalesce("text", F.lit("")), "next_text": F.coalesce("next_text", F.lit("")),
        "next_digests": F.coalesce("next_digests", F.array().cast("array<bigint>"))})
    chars = F.length("text")
    quarter = F.floor(chars / 4).cast("int")
    edited = texts.withColumn("edited", F.concat(F.left("text", chars - quarter), F.left("next_text", quarter)))
    return edited.withColumn("edited_digests", paragraph_digests(F.col("edited"))).select(
        "doc_id", chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("digests")).alias("fingerprint"), fingerprint(F.col("edited_digests")).alias("edited_fingerprint"),
        digest_likeness(F.col("digests"), F.col("edited_digests"), ALIKE).alias("near_edited"),
        digest_likeness(F.col("digests"), F.col("next_digests")).alias("near_next"))
