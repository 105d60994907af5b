"""A positional inverted index for exact phrase and proximity search.

Each task writes its documents' postings to a Parquet segment, grouped by term. Building the index
requires no shuffle, and a common term's posting list is distributed across all segments.

Phrases are matched by intersecting posting lists after subtracting each term's offset in the
phrase. The two shortest lists are intersected first, and the long lists of common terms are read
only for the remaining candidate documents. The join key is (term, document, position), which is
never a hot key. Everything here is built-in Spark SQL; no Python runs on executors.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName
from cohortlake.operators.joins import fan_out_join, salted_join, prefilter_by_keys
from cohortlake.scratch import materialize, releasing

# All non-alphanumeric ASCII characters. Listing them individually matches 3x as fast as ranges.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
# Sentinel term appended to every document. Its posting stores the document's id and length.
_END = ""
_RAREST_PAIR = ["term", "partner", "gap"]


def tokenize_terms(text: ColumnOrName) -> Column:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing only A-Z.

    Null text produces an empty array.
    """
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def phrase_key(terms: ColumnOrName) -> Column:
    """Hash a list of terms into the ``phrase`` key used by :meth:`PositionalIndex.occurrences`."""
    return F.unhex(F.md5(F.array_join(terms, " "))).alias("phrase")


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one posting (``term``, ``row``, zero-based ``position``) per corpus token.

    ``row`` is a surrogate document key local to this index, so duplicate rows and rows without an
    id are indexed as separate documents. Text is never truncated, and null text has no tokens.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index ``doc_id`` and ``text``, writing to a new ``path`` or else to a scratch table."""
        row_id = F.monotonically_increasing_id().alias("row")
        exploded_terms = F.posexplode(
            F.array_append(tokenize_terms("text"), _END)
        ).alias("position", "term")
        segments = (
            docs.select(row_id, F.col("doc_id").cast("long"), "text")
            .select("row", "doc_id", exploded_terms)
            .withColumn("doc_id", F.when(F.col("term") == _END, F.col("doc_id")))
            # Sorting by hash uses radix sort, which is several times faster than sorting strings.
            .sortWithinPartitions(F.hash("term"))
        )
        if path is None:
            return cls(materialize(segments))
        segments.write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index that :meth:`build` wrote to ``path``."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``row``, ``doc_id`` and ``n_words`` of every indexed document."""
        sentinels = self.postings.filter(F.col("term") == _END)
        return sentinels.select(
            "row", "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, queries: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches for each query (``query_id``, ``text``); see :meth:`occurrences`.

        Returns ``query_id``, ``doc_id``, ``first``, ``last`` and ``slop``. A query without tokens
        matches nothing, and repeated queries are deduplicated.
        """
        tokenized = queries.select("query_id", tokenize_terms("text").alias("terms"))
        with releasing(queries.sparkSession) as keep:
            matches = salted_join(
                self.occurrences(tokenized, slop), self.documents(), ["row"], "inner"
            )
            query_ids = tokenized.select(phrase_key("terms"), "query_id").distinct()
            query_matches = fan_out_join(
                [materialize(matches), query_ids], ["phrase"], "inner"
            )
            return keep(
                query_matches.select("query_id", "doc_id", "first", "last", "slop")
            )

    def occurrences(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences, including overlaps, of each distinct array in the ``terms`` column.

        Each term may appear up to ``slop`` tokens after its expected position, so one inserted
        token needs a slop of 1 and swapping adjacent tokens needs 2. Each term matches the earliest
        token in range, even if a repeated term also matched it. Returns the ``phrase`` key, the
        ``row``, the ``first`` and ``last`` matched positions and the ``slop`` used (0 if exact).
        """
        if slop < 0:
            raise ValueError("The slop can't be negative")
        distinct_phrases = phrases.select("terms").distinct()
        exploded_terms = F.posexplode("terms").alias("offset", "term")
        with releasing(phrases.sparkSession) as keep:
            terms = materialize(
                distinct_phrases.select(phrase_key("terms"), exploded_terms)
            )
            ranked = materialize(self._rarest_first(terms))
            candidates = materialize(self._intersect_rarest(ranked, slop))
            postings = prefilter_by_keys(self._lists(terms), candidates, ["row"])
            return keep(_intersect_all(candidates, ranked, postings, slop))

    def _lists(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the given terms, possibly with a few false positives."""
        return prefilter_by_keys(
            self.postings.select("term", "row", "position"), terms, ["term"]
        )

    def _rarest_first(self, terms: DataFrame) -> DataFrame:
        """Sort each phrase's terms into ``probes`` by ascending corpus frequency.

        Also returns the rarest ``term``, its offset (``lead``), the second rarest (``partner``) and
        its relative offset (``gap``). Phrases with a term missing from the corpus can't match and
        are dropped.
        """
        term_counts = materialize(self._lists(terms).groupBy("term").count())
        probes = F.sort_array(
            F.collect_list(F.struct("count", "term", "offset"))
        ).alias("probes")
        ranked = salted_join(terms, term_counts, ["term"]).groupBy("phrase").agg(probes)
        rarest = F.col("probes")[0]
        second_rarest = F.coalesce(F.get("probes", 1), rarest)
        return ranked.filter(rarest["count"].isNotNull()).select(
            "phrase",
            "probes",
            rarest["term"].alias("term"),
            rarest["offset"].alias("lead"),
            second_rarest["term"].alias("partner"),
            (second_rarest["offset"] - rarest["offset"]).alias("gap"),
        )

    def _intersect_rarest(self, ranked: DataFrame, slop: int) -> DataFrame:
        """Return rarest-term postings whose partner is within ``slop`` of its expected position.

        Overlapping phrases usually share their two rarest terms, so each pair is intersected once.
        """
        pairs = ranked.select(*_RAREST_PAIR).distinct()
        rarest_postings = fan_out_join(
            [materialize(self._lists(ranked)), pairs], ["term"], "inner"
        )
        expected = F.col("position") + F.col("gap")
        candidates = rarest_postings.withColumn(
            "at", F.explode(F.sequence(expected - slop, expected + slop))
        )
        partner_postings = self._lists(ranked.select(F.col("partner").alias("term")))
        join_keys = ["partner", "row", "at"]
        return (
            candidates.join(partner_postings.toDF(*join_keys), join_keys, "left_semi")
            .drop("at")
            .distinct()
        )


def _intersect_all(
    candidates: DataFrame, ranked: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Check each candidate against the postings and keep matches where every term is present."""
    latest_start = F.col("position") - F.col("lead")
    match_keys = ["phrase", "row", "start"]
    position = F.col("start") + F.col("offset") + F.col("shift")
    expected_postings = (
        fan_out_join([candidates, ranked], _RAREST_PAIR, "inner")
        .withColumn("start", F.explode(F.sequence(latest_start - slop, latest_start)))
        .select(*match_keys, F.size("probes").alias("length"), F.inline("probes"))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(slop))))
        .withColumn("position", position)
    )
    return (
        expected_postings.join(postings, ["term", "row", "position"], "left_semi")
        .repartition(*match_keys)
        .groupBy(*match_keys, "length", "offset")
        .agg(F.min("shift").alias("shift"))
        .groupBy(*match_keys, "length")
        .agg(
            F.count("*").alias("found"),
            F.min("shift").alias("slack"),
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            F.max("shift").alias("slop"),
        )
        # If every term is shifted (slack > 0), the match duplicates one with a later start.
        .filter("found = length AND slack = 0")
        .select("phrase", "row", "first", "last", "slop")
    )
