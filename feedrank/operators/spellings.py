"""Recordings submitted under different spellings: artist and title within a few edits.

Names agree if one edit for every ten characters of the longer one, or fewer, turns
one into the other.  No pair that agrees is missed.  A name is cut into one piece
more than it may have edits, so at least one piece is found whole in any name that
agrees with it; only names that share such a piece are compared.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from feedrank.session import cut_lineage, ship_library

PIECE = 8   # characters of a long name's pieces
LONG = 64   # from this length on, pieces of that size are more than the edits allowed


def plain_name(name: str) -> str:
    """The name without regard to case, outer and repeated white space, and the coding of accents."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def pieces(length: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of a name of up to ``LONG`` characters.

    A name may have a ninth of its length in edits, as the other name can be longer.
    """
    n = length // 9 + 1
    return [(length * i // n, length * (i + 1) // n) for i in range(n)]


def own_keys(name: str) -> list[str]:
    """The pieces by which a name is found."""
    n = len(name)
    if n >= LONG:
        return sorted({name[i : i + PIECE] for i in range(0, n - PIECE + 1, PIECE)})
    return [f"{n} {i} {name[a:b]}" for i, (a, b) in enumerate(pieces(n))]


def search_keys(name: str) -> list[str]:
    """All pieces of names that may agree with this one.

    Of the pieces found whole, one has no more edits before it than pieces, or
    no more after it; so piece ``i`` of ``m`` lies within ``i`` places of its own place
    counted from the start, and within ``m - 1 - i`` counted from the end.
    """
    n, keys = len(name), set()
    longest = n * 10 // 9
    if longest >= LONG:
        keys.update(name[i : i + PIECE] for i in range(n - PIECE + 1))
    for other in range(n - n // 10, min(longest, LONG - 1) + 1):
        cuts = pieces(other)
        for i, (a, b) in enumerate(cuts):
            left, right = i, len(cuts) - 1 - i
            for start in range(max(0, a - left, a + n - other - right), min(n - b + a, a + left, a + n - other + right) + 1):
                keys.add(f"{other} {i} {name[start:start + b - a]}")
    return sorted(keys)


def _each(function: Callable, returns: str, kind: pa.DataType) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to every name."""
    def run(names: pa.Array) -> pa.Array:
        return pa.array([None if name is None else function(name) for name in names.to_pylist()], kind)
    return F.arrow_udf(run, returns)


def _edits(a: str, b: str) -> Column:
    """Edits between two names; -1 if they are more than agreeing names have."""
    return F.expr(f"levenshtein({a}, {b}, cast(greatest(char_length({a}), char_length({b})) div 10 as int))")


def match_spellings(tracks: DataFrame) -> DataFrame:
    """For each track, the known recording closest to it: ``recording_msid, known_mbid, recording_mbid, edits``.

    ``recording_mbid`` is that of the *other* track with a canonical id whose artist and title
    both agree and need the fewest edits together; ties go to the smallest id.  Without
    one, it and ``edits`` are null.  ``known_mbid`` is the track's own canonical id.

    Artists are compared first, each name once, and titles only between artists
    that agree.  Equal names are one entry, and a title is looked up by artist and
    piece, so neither a common title nor an artist with a third of all tracks meets in one task.
    """
    ship_library(tracks.sparkSession)
    plain = _each(plain_name, "string", pa.string())
    keys, search = (_each(f, "array<string>", pa.list_(pa.string())) for f in (own_keys, search_keys))
    named = cut_lineage(tracks.select("recording_msid", F.col("recording_mbid").alias("mbid"), plain("artist_name").alias("artist"),
                                      plain("track_name").alias("title")), "plain-names")
    # a track's own row can be the best of its entry, so the best two are kept
    in_entry = Window.partitionBy("artist", "title").orderBy("mbid", "recording_msid")
    known = (named.where("mbid is not null").withColumn("place", F.dense_rank().over(in_entry)).where("place <= 2")
             .groupBy("artist", "title").agg(F.collect_set(F.struct("mbid", "recording_msid")).alias("rows")))
    known = cut_lineage(known.withColumn("entry", F.monotonically_increasing_id()), "known-names")
    names = cut_lineage(named.select("artist", "title").distinct().withColumn("name", F.monotonically_increasing_id()), "names")
    # names that share many pieces meet often, so pairs are made distinct and stored before their edits are counted
    artists = (names.select("artist").distinct().select("artist", F.explode(search("artist")).alias("key"))
               .join(known.select(F.col("artist").alias("known_artist")).distinct()
                     .select("known_artist", F.explode(keys("known_artist")).alias("key")), "key")
               .select("artist", "known_artist").distinct())
    artists = cut_lineage(cut_lineage(artists, "artist-pairs").withColumn("artist_edits", _edits("artist", "known_artist"))
                          .where("artist_edits >= 0"), "artist-spellings")
    titles = (names.withColumn("keys", search("title")).join(artists, "artist")
              .select("name", "known_artist", "artist_edits", F.explode("keys").alias("key")))
    entries = known.select(F.col("artist").alias("known_artist"), "entry", F.explode(keys("title")).alias("key"))
    pairs = cut_lineage(titles.join(entries, ["known_artist", "key"]).select("name", "entry", "artist_edits").distinct(), "title-pairs")
    found = (pairs.join(names, "name").join(known.select("entry", F.col("title").alias("known_title"), "rows"), "entry")
             .withColumn("title_edits", _edits("title", "known_title")).where("title_edits >= 0")
             .select("artist", "title", (F.col("artist_edits") + F.col("title_edits")).alias("edits"), F.explode("rows").alias("row"))
             .select("artist", "title", "edits", "row.*"))
    closest = Window.partitionBy("artist", "title").orderBy("edits", "mbid", "recording_msid")
    best = (found.withColumn("place", F.dense_rank().over(closest)).where("place <= 2").groupBy("artist", "title")
            .agg(F.sort_array(F.collect_set(F.struct("edits", "mbid", "recording_msid"))).alias("best")))
    other = F.get(F.filter("best", lambda c: c["recording_msid"] != F.col("recording_msid")), F.lit(0))
    return (named.join(best, ["artist", "title"], "left").withColumn("other", other)
            .select("recording_msid", F.col("mbid").alias("known_mbid"), F.col("other.mbid").alias("recording_mbid"), F.col("other.edits").alias("edits")))


def match_quality(matched: DataFrame) -> Row:
    """Precision and recall over the tracks whose canonical id is known: ``num_known, precision, recall``.

    Each was matched without its own row.  Recall counts those whose recording
    has another track, as no other can be found.
    """
    known = matched.where("known_mbid is not null")
    others = known.groupBy("known_mbid").agg(F.count("*").alias("n"), F.count_if(F.expr("recording_mbid = known_mbid")).alias("right"),
                                             F.count("recording_mbid").alias("found"))
    return others.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("num_known"), F.try_divide(F.sum("right"), F.sum("found")).alias("precision"),
                      F.try_divide(F.sum("right"), F.sum(F.when(F.col("n") > 1, F.col("n")))).alias("recall")).first()
