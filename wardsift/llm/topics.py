"""Coarse keyword-based topic classification for corpora without topic labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsift.llm.documents import once

DEFAULT_TOPIC = "general"

# Space-separated lowercase keywords for each topic.
TOPIC_KEYWORDS = {
    "commerce": "price cart checkout shipping discount order payment card contact phone",
    "health": "patient doctor hospital disease symptom treatment diagnosis clinical",
    "legal": "license licensed licence copyright rights terms court law liability",
    "science": "research experiment theory hypothesis laboratory journal equation",
    "software": "api token key password http https function server database install",
}


def classify_topic(
    text: Column | str, keywords: Mapping[str, str] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most distinct keyword matches, breaking ties by listed order.

    Text with no matches, including null or empty text, is classified as ``general``.
    """
    keywords_by_topic = {topic: words.split() for topic, words in keywords.items()}
    all_keywords = F.lit(
        [word for words in keywords_by_topic.values() for word in words]
    )
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )

    def select_best_topic(matches: Column) -> Column:
        match_counts = [
            F.size(F.array_intersect(matches, F.lit(topic_words)))
            for topic_words in keywords_by_topic.values()
        ]
        scores = F.array(F.lit(0), *match_counts)
        return F.lit([DEFAULT_TOPIC, *keywords_by_topic])[
            F.array_position(scores, F.array_max(scores)) - 1
        ]

    return once(F.array_intersect(words, all_keywords), select_best_topic)
