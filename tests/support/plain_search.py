"""Pure-Python reference search, written from the specification. It shares only the stemmer with the library."""

import json
import math
import re
from collections import Counter

from broadsheet.functions.porter import stem
from tests.support.brute_force import greedy_page


def paragraphs(article: dict) -> list[str]:
    blocks = filter(None, article.get("contents") or [])
    return [
        b["content"]
        for b in blocks
        if b.get("subtype") == "paragraph" and b.get("content") is not None
    ]


def valid_deliveries(feed: list[tuple]) -> list[dict]:
    """Return the valid articles in the feed with their ``delivery_id`` and ``sent_at``, oldest first."""
    deliveries = []
    for delivery_id, sent_at, payload in sorted(
        set(feed), key=lambda row: (row[1], row[0])
    ):
        try:
            article = json.loads(payload)
        except ValueError:
            continue
        if isinstance(article, dict) and article.get("id"):
            deliveries.append(
                article | {"delivery_id": delivery_id, "sent_at": sent_at}
            )
    return deliveries


def sort_hits(scores: dict[str, float]) -> list[tuple[str, float]]:
    return sorted(
        ((docid, score) for docid, score in scores.items() if score > 0),
        key=lambda hit: (-round(hit[1], 9), hit[0]),
    )


class PlainSearch:
    """In-memory reference search. Articles are deduplicated by id, keeping the last occurrence."""

    def __init__(
        self,
        articles: list[dict],
        query_texts: list[str],
        stop_words: set[str],
        n_paragraphs: int = 5,
    ):
        self.stop_words = stop_words
        self.queries = sorted(set(query_texts))
        self.articles = {article["id"]: article for article in articles}
        self.counts = {
            docid: self.count(article, n_paragraphs)
            for docid, article in self.articles.items()
        }
        self.cf = Counter(
            term for counts in self.counts.values() for term in counts.elements()
        )
        self.total_terms = self.cf.total()
        self.df = Counter(term for counts in self.counts.values() for term in counts)
        self.uses = Counter(term for query in query_texts for term in self.terms(query))

    def tokens(self, text: str | None) -> list[str]:
        return [token.lower() for token in re.findall("[A-Za-z0-9]+", text or "")]

    def terms(self, text: str | None) -> list[str]:
        return [
            stem(token) for token in self.tokens(text) if token not in self.stop_words
        ]

    def text(self, article: dict, n_paragraphs: int = 5) -> str:
        return " ".join(
            [article.get("title") or "", *paragraphs(article)[:n_paragraphs]]
        )

    def count(self, article: dict, n_paragraphs: int = 5) -> Counter:
        return Counter(self.terms(self.text(article, n_paragraphs)))

    def title(self, docid: str) -> str | None:
        return self.articles[docid].get("title")

    def term_score(self, term: str, counts: Counter, mode: str) -> float:
        tf = counts[term]
        dl = counts.total()
        n_docs = len(self.articles)
        total_terms = self.total_terms
        if not tf or not self.cf[term]:
            return 0
        if mode == "bm25":
            idf = math.log(1 + (n_docs - self.df[term] + 0.5) / (self.df[term] + 0.5))
            return (
                idf
                * tf
                * 2.2
                / (tf + 1.2 * (0.25 + 0.75 * dl / (total_terms / n_docs)))
            )
        scale = (
            total_terms // n_docs * (n_docs // (self.cf[term] * self.uses[term]))
            if mode == "compat"
            else total_terms / self.cf[term]
        )
        relative_tf = tf / dl if tf < dl else 0.99999
        log_ratio = math.log2(tf * scale / dl) if scale else -math.inf
        return (
            (1 - relative_tf) ** 2
            / (tf + 1)
            * (tf * log_ratio + 0.5 * math.log2(2 * math.pi * tf * (1 - relative_tf)))
        )

    def score(self, query: str | dict | None, counts: Counter, mode: str) -> float:
        """Score a document's term counts against a query, given as text or as a mapping of terms to weights."""
        weights = query if isinstance(query, dict) else Counter(self.terms(query))
        total = sum(
            weight * self.term_score(term, counts, mode)
            for term, weight in weights.items()
        )
        return total / sum(weights.values()) if weights and mode != "bm25" else total

    def hits(self, query: str | dict | None, mode: str) -> list[tuple[str, float]]:
        return sort_hits(
            {
                docid: self.score(query, counts, mode)
                for docid, counts in self.counts.items()
            }
        )

    def walk(
        self, hits: list[tuple[str, float]], k: int = 10, threshold: float = 0.5
    ) -> list[tuple]:
        """Return ``(rank, docid, score, title)`` for the top ``k`` hits, skipping near-duplicate titles."""
        selected_ids = greedy_page(
            [(docid, score, self.title(docid)) for docid, score in hits], k, threshold
        )
        return [
            (rank, docid, dict(hits)[docid], self.title(docid))
            for rank, docid in enumerate(selected_ids, 1)
        ]

    def page(self, query: str | dict | None, mode: str) -> list[tuple]:
        return self.walk(self.hits(query, mode))

    def run(self, mode: str) -> list[tuple]:
        """Return ``(query, rank, docid, score, title)`` rows for every query in the batch."""
        return [
            (query, *row) for query in self.queries for row in self.page(query, mode)
        ]
