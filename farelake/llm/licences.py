"""Sentence-level licence detection.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files" (2010). Sentences containing a legal keyword are normalised and mapped to the
identifiers of known licence sentences. Ordered rules then match the sequence of identifiers.
The implementation uses only row-level DataFrame functions and requires no shuffle.
"""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm import licence_rules as known

# Notice lines count as separate sentences even though they do not end with a full stop.
_NOTICE_LINE = (
    r"(?m)^[^\w\n]{0,20}+(spdx-license-identifier|copyright [(©\d]|licen[cs]e:).*$"
)

# A sentence ends at terminal punctuation (except in "v. 2.0"), at a colon that ends a line, or at a
# line with no letters or digits.
_SENTENCE_END = r"[.!?](?<!\sv\.|\sver\.)[\"')]*+\s|:[ \t\r]*+\n|\n[^\p{L}\p{N}\n]*+\n"

# Notices repeat their preamble per copyright holder. A rule consumes at most this many preamble sentences.
_MAX_PREAMBLE_LENGTH = 50


def scan_licences(docs: DataFrame) -> DataFrame:
    """Detect the licences declared in the full text of each document.

    Returns one row per input row with doc_id, `sentences` (the identifiers of its legal sentences,
    in order), `licences` (distinct, in order) and `category` (that of the most restrictive licence).
    Texts with no licence, including null or empty texts, get the category 'none'. Document IDs are
    only passed through, so they may be null or duplicated. Empty input produces empty output.
    """
    text = F.col("text")
    sentences = F.split(
        F.regexp_replace(text, _NOTICE_LINE, "\n\n$0\n\n"), _SENTENCE_END
    )
    legal_sentences = F.transform(
        F.filter(sentences, _has_keyword), _normalise_sentence
    )
    sentence_ids = F.when(
        _has_keyword(text), F.transform(legal_sentences, _classify_sentence)
    ).otherwise(F.array())
    return (
        docs.select("doc_id", F.lower("text").alias("text"))
        .select("doc_id", sentence_ids.alias("sentences"))
        .withColumn("licences", _match_licences(F.col("sentences")))
        .withColumn("category", _most_restrictive_category(F.col("licences")))
    )


def _has_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, known.KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.replace(sentence, F.lit("©"), F.lit(" copyright "))
    for pattern, replacement in ((r"[^\p{L}\p{N}]+", " "), *known.EQUIVALENTS):
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _classify_sentence(sentence: Column) -> Column:
    matches = (
        F.when(sentence.rlike(pattern), name)
        for name, pattern in known.SENTENCE_PATTERNS.items()
    )
    return F.coalesce(*matches, F.lit(known.UNRECOGNISED))


def _match_licences(sentence_ids: Column) -> Column:
    """Extract licences by applying the rules in order, replacing matched `<identifiers>` with `[licence]`."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    preamble = f"(<({'|'.join(known.PREAMBLE)})>){{0,{_MAX_PREAMBLE_LENGTH}}}"
    for rule in known.RULES:
        sequence = F.regexp_replace(
            sequence, preamble + _build_rule_pattern(rule), f"[{rule.licence}]"
        )
    licences = F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]")))
    return F.when(F.size(sentence_ids) > 0, licences).otherwise(F.array())


def _build_rule_pattern(rule: known.Rule) -> str:
    """Build a rule's regex. Gaps match up to its next sentence, possessively to avoid stack overflow."""
    clause_pattern = "|".join((*known.CLAUSES, *rule.mentions))
    return "".join(
        (
            f"(?:(?!<{next_id}>)<(?:{clause_pattern})>)*+"
            if sentence_id == known.GAP
            else f"<{sentence_id}>"
        )
        for sentence_id, next_id in pairwise((*rule.sentences, None))
    )


def _most_restrictive_category(licences: Column) -> Column:
    def match_category(category: str) -> Column:
        category_licences = sorted(
            {rule.licence for rule in known.RULES if rule.category == category}
        )
        return F.when(F.arrays_overlap(licences, F.lit(category_licences)), category)

    return F.coalesce(*map(match_category, reversed(known.CATEGORIES)), F.lit("none"))
