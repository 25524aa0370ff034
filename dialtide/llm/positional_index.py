"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each task sorts the postings of its own documents by term and
writes them as one segment. So no posting is shuffled to build it, and the commonest word is spread
as evenly as the documents are. Only built-in functions are used.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from dialtide.llm.corpus import document_texts
from dialtide.operators.joins import lookup_join, skew_join
from dialtide.session import materialize_as_table, write_table

# A table of search terms has a few numbers per row, and is broadcast up to this many rows.
BROADCAST_TERMS = 2_000_000
# Candidates are checked in stretches of 2 ** 14 words, so a very long text makes no huge row.
_POSITION_BLOCK_BITS = 14

# Words consist of digits, letters, and everything beyond ASCII.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def tokenize_for_index(text: Column | str) -> Column:
    """The words of a text as the index knows them: A to Z lower-cased, ASCII punctuation gone.

    Splitting at a plain space takes a fraction of the time of matching each word with a pattern.
    """
    blanks = " " * len(_SEPARATORS)
    spaced = translate(text, ascii_uppercase + _SEPARATORS, ascii_lowercase + blanks)
    return array_remove(split(spaced, " "), "")


def _match_length(phrase: Column, found: Column) -> Column:
    """How many of the words ``found`` it takes to hold the phrase in order, from the first on."""

    def advance(state: Column, word: Column) -> Column:
        matched = state["matched"] + (word == get(phrase, state["matched"])).cast("int")
        moved = struct(matched.alias("matched"), (state["read"] + 1).alias("read"))
        return when(state["matched"] < size(phrase), moved).otherwise(state)

    def finish(state: Column) -> Column:
        return when(state["matched"] == size(phrase), state["read"])

    nothing = struct(lit(0).alias("matched"), lit(0).alias("read"))
    return when(get(found, 0) == phrase[0], aggregate(found, nothing, advance, finish))


@dataclass(frozen=True)
class PositionalIndex:
    """The ``postings`` (``term``, ``doc_id``, ``position``) of ``texts``.

    A term is the hash of a word. Each document also has one posting without a term, at its end.
    """

    texts: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "PositionalIndex":
        """Write the postings of every word of every document to a new ``folder``.

        Sorting postings takes over ten times the memory of their text. So the texts are first dealt
        into segments of the session's advisory partition size, whatever their files' size.
        """
        texts = document_texts(docs)
        words_and_end = concat(
            tokenize_for_index("text"), array(lit(None).cast("string"))
        )
        term = when(col("word").isNotNull(), xxhash64("word"))
        postings = (
            texts.hint("rebalance", "doc_id")
            .select("doc_id", posexplode(words_and_end).alias("position", "word"))
            .select(term.alias("term"), "doc_id", "position")
            .sortWithinPartitions("term")
        )
        return cls(
            texts, write_table(postings, folder, {"parquet.block.size": 32 << 20})
        )

    @classmethod
    def open(cls, docs: DataFrame, folder: str) -> "PositionalIndex":
        """The index that was built earlier from the same documents."""
        return cls(document_texts(docs), docs.sparkSession.read.parquet(folder))

    def lengths(self) -> DataFrame:
        """``n_words`` of every document."""
        ends = self.postings.filter(col("term").isNull())
        return ends.select("doc_id", col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """The ``start`` and ``length`` of each match of ``phrases`` (``phrase_id``, ``words``).

        A match has the phrase's words in order, with at most ``slop`` other words among them. From
        each start, the shortest is given. The lists of a phrase's two rarest terms are shifted by
        their distance in the phrase and intersected. The few places that remain are compared with
        the text, which is cheaper than shuffling the lists of common words, and also exact.
        """
        plans = materialize_as_table(self._anchor(phrases), "phrase-anchors")
        probes = plans.select("probe", "first", "second", "gap").distinct()
        shift = explode(sequence(lit(0), lit(slop))).alias("shift")

        firsts = self._lists(probes.select(col("first").alias("term"), "probe"))
        seconds = self._lists(
            probes.select(col("second").alias("term"), "probe", "gap", shift)
        )
        adjusted = seconds.withColumn(
            "position", col("position") - col("gap") - col("shift")
        )
        together = firsts.join(adjusted, ["probe", "doc_id", "position"], "left_semi")

        askers = plans.select("probe", "phrase_id", "words", "lead", shift)
        candidates = (
            skew_join(together, askers, "probe")
            .withColumn("start", col("position") - col("lead") - col("shift"))
            .filter(col("start") >= 0)
        )
        return self._confirm(candidates, slop)

    def _lists(self, terms: DataFrame) -> DataFrame:
        """The postings of ``terms``, with that frame's other columns."""
        if terms.count() <= BROADCAST_TERMS:
            return self.postings.join(broadcast(terms), "term")
        return skew_join(self.postings, terms, "term")

    def _anchor(self, phrases: DataFrame) -> DataFrame:
        """Each phrase's two rarest terms, ``gap`` apart after ``lead`` words, as one ``probe``.

        A phrase with a word that the corpus lacks cannot match, and is left out.
        """
        terms = phrases.select(
            "phrase_id", posexplode("words").alias("offset", "word")
        ).select("phrase_id", "offset", xxhash64("word").alias("term"))
        frequencies = (
            self._lists(terms.select("term").distinct()).groupBy("term").count()
        )
        ranked = struct(coalesce("count", lit(0)).alias("count"), "offset", "term")
        in_order = sort_array(
            transform("rarest", lambda anchor: anchor.dropFields("count"))
        )
        first = element_at(in_order, 1)
        second = element_at(in_order, -1)
        return (
            lookup_join(terms, frequencies, "term")
            .groupBy("phrase_id")
            .agg(F.slice(sort_array(collect_list(ranked)), 1, 2).alias("rarest"))
            .filter(col("rarest")[0]["count"] > 0)
            .select(
                "phrase_id",
                first["term"].alias("first"),
                second["term"].alias("second"),
                first["offset"].alias("lead"),
                (second["offset"] - first["offset"]).alias("gap"),
            )
            .withColumn("probe", xxhash64("first", "second", "gap"))
            .join(phrases.select("phrase_id", "words"), "phrase_id")
        )

    def _confirm(self, candidates: DataFrame, slop: int) -> DataFrame:
        stretches = candidates.groupBy(
            "doc_id", shiftright("start", _POSITION_BLOCK_BITS)
        ).agg(collect_set(struct("phrase_id", "words", "start")).alias("candidates"))

        def check(candidate: Column) -> Column:
            phrase = candidate["words"]
            found = F.slice("text_words", candidate["start"] + 1, size(phrase) + slop)
            return candidate.withField(
                "length", _match_length(phrase, found)
            ).dropFields("words")

        # As a generated column, the words cannot be inlined into the check and split again for
        # every candidate.
        return (
            self.texts.join(stretches, "doc_id")
            .withColumn("text_words", explode(array(tokenize_for_index("text"))))
            .select("doc_id", inline(transform("candidates", check)))
            .filter(col("length").isNotNull())
        )
