"""Names that are probably misspellings of each other.

Two names of which the longer has n characters count as alike up to n / 5 edits.
If that name is cut into one piece more than edits are allowed, an alike name
holds at least one piece unchanged, shifted by no more than the edits before or
after it. Pieces are therefore the keys of a join, and only names that share one
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.auctions import normalise_lienholder
from gavel.sources.tables import materialise

CHARACTERS_PER_EDIT = 5
# A piece shared by more names, such as a common ending, is compared in blocks of this size.
NAMES_PER_BLOCK = 1000
_PIECE = ["length", "nth", "piece"]


def _whole(value: Column) -> Column:
    return F.floor(value).cast("int")


def _edits(length: Column) -> Column:
    return _whole(length / CHARACTERS_PER_EDIT)


def _start(length: Column, nth: Column) -> Column:
    return _whole(nth * length / (_edits(length) + 1))


def _piece(length: Column, nth: Column, piece: Column) -> Column:
    return F.struct(length.alias("length"), nth.alias("nth"), piece.alias("piece"))


def _pieces(name: Column) -> Column:
    """The pieces of a name, by its length and their place."""
    length = F.length(name)
    return F.transform(
        F.sequence(F.lit(0), _edits(length)),
        lambda nth: _piece(length, nth, F.substring(name, _start(length, nth) + 1, _start(length, nth + 1) - _start(length, nth))),
    )


def _probes(name: Column) -> Column:
    """Every part of a name that can be an unchanged piece of an alike name of equal or greater length."""
    own = F.length(name)

    def of_piece(length: Column, nth: Column) -> Column:
        start, size = _start(length, nth), _start(length, nth + 1) - _start(length, nth)
        shifted, after = start + own - length, _edits(length) - nth
        first = F.greatest(F.lit(0), start - nth, shifted - after)
        last = F.least(own - size, start + nth, shifted + after)
        return F.when(first <= last, F.transform(F.sequence(first, last), lambda at: _piece(length, nth, F.substring(name, at + 1, size))))

    def of_length(length: Column) -> Column:
        return F.flatten(F.array_compact(F.transform(F.sequence(F.lit(0), _edits(length)), lambda nth: of_piece(length, nth))))

    longest = _whole(own * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1))
    return F.flatten(F.transform(F.sequence(own, longest), of_length))


def misspellings(names: DataFrame) -> DataFrame:
    """(name, variant, distance, name_lots, variant_lots) of all alike pairs of names(name, lots).

    `names` holds each name once. The more frequent name of a pair comes first,
    or the smaller one if both are equally frequent.
    """
    # Names too short for an edit are alike to none.
    names = materialise(names.filter(F.length("name") >= CHARACTERS_PER_EDIT - 1), "names")
    pieces = names.select("name", "lots", F.inline(_pieces(F.col("name")))).filter(F.col("length") >= CHARACTERS_PER_EDIT)
    blocks = pieces.groupBy(*_PIECE).agg(F.ceil(F.count(F.lit(1)) / NAMES_PER_BLOCK).alias("_blocks"))
    pieces = pieces.join(blocks, _PIECE).withColumn("_block", F.pmod(F.xxhash64("name"), F.col("_blocks"))).drop("_blocks")
    probes = names.select(F.col("name").alias("_name"), F.col("lots").alias("_lots"), F.inline(_probes(F.col("name"))))
    probes = probes.distinct().join(blocks, _PIECE).withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")
    alike = (
        pieces.join(probes, [*_PIECE, "_block"])
        .filter(F.col("name") != F.col("_name"))
        .withColumn("distance", F.levenshtein("name", "_name"))
        .filter(F.col("distance") <= _edits(F.col("length")))
    )
    leads = (F.col("lots") > F.col("_lots")) | ((F.col("lots") == F.col("_lots")) & (F.col("name") < F.col("_name")))
    one, other = F.struct("name", "lots"), F.struct(F.col("_name").alias("name"), F.col("_lots").alias("lots"))
    pairs = alike.select(F.when(leads, one).otherwise(other).alias("a"), F.when(leads, other).otherwise(one).alias("b"), "distance")
    return pairs.select(
        F.col("a.name").alias("name"),
        F.col("b.name").alias("variant"),
        "distance",
        F.col("a.lots").alias("name_lots"),
        F.col("b.lots").alias("variant_lots"),
    ).distinct()


def lienholder_misspellings(staging: DataFrame) -> DataFrame:
    """Pairs of lienholder names that are probably the same, with their numbers of staged lots."""
    named = staging.select(normalise_lienholder(F.col("lienholder_name")).alias("name")).filter(F.col("name").isNotNull())
    return misspellings(named.groupBy("name").agg(F.count(F.lit(1)).alias("lots")))
