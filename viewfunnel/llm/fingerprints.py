"""Document fingerprints that add up paragraph by paragraph.

Each paragraph is hashed to a wide vector of zeros and ones, and a document's
fingerprint is the sum of its paragraphs' vectors.  The order of paragraphs
therefore doesn't matter, and a paragraph is added to or taken from a
fingerprint without reading the rest of the document.  Equal collections of
paragraphs have equal fingerprints, and the share of common paragraphs can be
estimated from two fingerprints alone.

A fingerprint is an array of ``WORDS`` numbers.  Each number holds three
counters of 20 bits and is kept modulo 2**60.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewfunnel.llm.ordering import with_next

# Numbers per hash: one for each shift that brings other hash bits under the
# three counters.
SHIFTS = 20
HASHES = 2
WORDS = SHIFTS * HASHES + 1
COUNTERS = 1 | 1 << 20 | 1 << 40
MODULUS = 1 << 60


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text: its lines, cut after each sentence's end.

    Corpora often keep a whole text on one line; without the cut such a
    document would be a single paragraph, alike to nothing but itself.  The
    paragraphs joined again give the text, so none is lost.  A NULL or empty
    text has none.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"(?<=[.!?] |\n)"), "")


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the fingerprint of column ``text`` as column ``name``.

    Its last number counts the paragraphs.
    """

    def hashes(seed: int) -> Column:
        return F.transform("_parts", lambda part: F.xxhash64(F.lit(seed), part))

    hashed = rows.withColumn("_parts", paragraphs(F.col(text))).withColumns(
        {f"_hash{seed}": hashes(seed) for seed in range(HASHES)}
    )

    def added(hashes: str, shift: int) -> Column:
        def step(total: Column, h: Column) -> Column:
            counters = F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(COUNTERS))
            return (total + counters).bitwiseAND(F.lit(MODULUS - 1))

        return F.aggregate(hashes, F.lit(0).cast("long"), step)

    numbers = [added(f"_hash{k}", shift) for k in range(HASHES) for shift in range(SHIFTS)]
    summed = hashed.withColumn(name, F.array(*numbers, F.size("_parts").cast("long")))
    return summed.drop("_parts", *[f"_hash{k}" for k in range(HASHES)])


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of two documents' paragraphs together (``sign`` 1), or
    of the first without the second's (``sign`` -1)."""
    return F.zip_with(a, b, lambda x, y: (x + sign * y).bitwiseAND(F.lit(MODULUS - 1)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one hexadecimal string."""
    return F.array_join(F.transform(fingerprint, lambda n: F.lpad(F.lower(F.hex(n)), 15, "0")), "")


def centred(fingerprint: Column) -> Column:
    """Its counters as plain numbers that are zero on average.

    Each counter is the number of paragraphs whose hash has a certain bit, so
    half the paragraphs on average.
    """
    count = F.element_at(fingerprint, -1)
    low = F.lit((1 << 20) - 1)

    def counters(at: int) -> Column:
        numbers = F.slice(fingerprint, 1, WORDS - 1)
        return F.transform(numbers, lambda n: (2 * F.shiftright(n, at).bitwiseAND(low) - count).cast("double"))

    return F.concat(counters(0), counters(20), counters(40))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column, of_a: Column, of_b: Column) -> Column:
    """Share of common paragraphs, from 0 to 1, estimated from two documents'
    centred counters ``of_a`` and ``of_b``; 1 for equal fingerprints.

    The product of two sums of random vectors is on average what their common
    terms contribute.  With 120 counters it strays by about 0.09.
    """
    size = F.sqrt(dot(of_a, of_a) * dot(of_b, of_b))
    cosine = F.when(size > 0, dot(of_a, of_b) / size).otherwise(F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(0.999)))


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How each document's fingerprint takes to a half-replaced text.

    In the edited text the last half of the characters (rounded down) gives
    way to as many from the start of the next document, in ascending ``doc_id``
    order; the first document follows the last.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``: both fingerprints as text, and the likeness of
    the document's to the edited text's and to the next document's.  NULL texts
    count as empty, two empty texts are alike, repeated rows each give a row,
    and other columns are ignored.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    paired = with_next(with_fingerprint(rows, "text", "own"), "doc_id", ["text", "own"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = paired.select(
        "doc_id",
        "own",
        F.col("_next.own").alias("next"),
        F.length("text").cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("_next.text", F.lit(1), half)).alias("edited_text"),
    )
    both = with_fingerprint(edited, "edited_text", "edited").withColumns(
        {f"_{name}": centred(F.col(name)) for name in ("own", "edited", "next")}
    )
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited"), F.col("_own"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next"), F.col("_own"), F.col("_next")).alias("near_next"),
    )
