"""Personal data in texts: exact patterns, extended by a skip-chain random field.

Patterns find email addresses, IP addresses, card and phone numbers.  They miss what is
written less completely, such as a phone number without its country code.  A conditional
random field labels every token with a digit or an at sign from its shape, its neighbours,
and tokens elsewhere in the document that repeat it or share its digits: those are linked,
and messages passed around the loops make such mentions agree.  Its parameters are fitted
to the patterns' own finds in a bounded sample of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import bounded_sample

KINDS = ("email", "ip", "card", "phone")
# Texts, at most, that the field is fitted to, and their length; all documents are searched whole.
TRAINING_DOCUMENTS = 3000
TRAINING_CHARS = 20_000
SURE = 0.95

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")
_EDGES = re.compile(r"^[^0-9A-Za-z+(]+|[^0-9A-Za-z)]+$")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    total += sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _small_parts(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in address.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; each at sign is looked at once, however long the words are."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all exact matches, by start and kind."""
    found = [(a, b, 0) for a, b in _emails(text)]
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if _small_parts(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), 2))
    found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text)
              if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda span: (span[0], span[2]))


@dataclass
class Graph:
    """Marked tokens of several documents.

    ``links`` has rows (a, b, type): type 0 joins a token to the next one when nothing
    stands between them, type 1 joins mentions that repeat each other.
    """

    document: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: list[list[str]]
    links: np.ndarray


def _describe(core: str) -> list[str]:
    digits = _NOT_DIGIT.sub("", core)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", core))
    checks = f"{12 <= len(digits) <= 19 and _luhn(digits)}{bool(_IP.fullmatch(core)) and _small_parts(core)}"
    return ["any", "shape " + shape[:24], "form " + re.sub("9+", "9", shape)[:24],
            f"digits {min(len(digits), 20)}", "checks " + checks, f"at {'@' in core}"]


def build_graph(texts: list[str]) -> Graph:
    rows, features, links = [], [], []
    for document, text in enumerate(texts):
        last: dict[str, int] = {}
        before = None
        for order, token in enumerate(_TOKEN.finditer(text)):
            if not _MARKED.search(token[0]):
                continue
            core = _EDGES.sub("", token[0])
            if not core:
                continue
            here = len(rows)
            start = token.start() + token[0].index(core)
            rows.append((document, start, start + len(core)))
            features.append(_describe(core[:200]))
            if before == order - 1:
                links.append((here - 1, here, 0))
            before = order
            digits = _NOT_DIGIT.sub("", core)
            for key in {core.lower(), digits[-7:] if len(digits) >= 7 else core.lower()}:
                if key in last:
                    links.append((last[key], here, 1))
                last[key] = here
    table = np.array(rows, np.int64).reshape(-1, 3)
    return Graph(table[:, 0], table[:, 1], table[:, 2], features,
                 np.unique(np.array(links, np.int64).reshape(-1, 3), axis=0))


@dataclass
class Field:
    """Weights of features and labels, and of the label pairs that links join."""

    columns: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray

    def scores(self, graph: Graph) -> np.ndarray:
        scores = np.zeros((len(graph.features), len(KINDS) + 1))
        for row, names in zip(scores, graph.features):
            row += self.weights[[self.columns[n] for n in names if n in self.columns]].sum(axis=0)
        return scores


def _normal(log: np.ndarray) -> np.ndarray:
    high = log.max(axis=1, keepdims=True)
    return log - high - np.log(np.exp(log - high).sum(axis=1, keepdims=True))


def fit_field(texts: list[str], steps: int = 300) -> Field:
    """Fit a field to what the patterns find in ``texts``.

    Each token's label is predicted from its features and its linked tokens' labels.
    """
    graph = build_graph(texts)
    names = sorted({n for f in graph.features for n in f})
    columns = {n: k for k, n in enumerate(names)}
    n, labels = len(graph.features), len(KINDS) + 1
    known = np.zeros(n, np.int64)
    first = np.searchsorted(graph.document, np.arange(len(texts) + 1))
    for document, text in enumerate(texts):
        nodes = slice(first[document], first[document + 1])
        for start, end, kind in find_patterns(text):
            known[nodes][(graph.start[nodes] < end) & (graph.end[nodes] > start)] = kind + 1
    width = max(map(len, graph.features), default=1)
    index = np.array([[columns[x] for x in f] for f in graph.features], np.int64).reshape(n, width)
    truth = np.eye(labels)[known]
    weights, pairs = np.zeros((len(names), labels)), np.zeros((2, labels, labels))
    a, b, kind = graph.links.T
    for _ in range(steps if n else 0):
        scores = weights[index].sum(axis=1)
        np.add.at(scores, b, pairs[kind, known[a]])
        np.add.at(scores, a, pairs[kind, :, known[b]])
        error = truth - np.exp(_normal(scores))
        change = np.zeros_like(weights)
        for column in index.T:
            np.add.at(change, column, error)
        weights += 2.0 * change / (10 + np.bincount(index.ravel(), minlength=len(names)))[:, None] - 1e-3 * weights
        shift = np.zeros_like(pairs)
        np.add.at(shift, (kind, known[a]), error[b])
        np.add.at(shift.transpose(0, 2, 1), (kind, known[b]), error[a])
        pairs += 2.0 * shift / (10 + len(a)) - 1e-3 * pairs
    return Field(columns, weights, pairs)


def label_chances(graph: Graph, field: Field, rounds: int = 12) -> np.ndarray:
    """Chance of each label for every token, by passing messages along all links at once."""
    scores = field.scores(graph)
    a, b, kind = graph.links.T
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
    weight = np.concatenate([field.pairs[kind], field.pairs[kind].transpose(0, 2, 1)])
    messages = np.zeros((len(source), scores.shape[1]))
    for _ in range(rounds if len(a) else 0):
        belief = scores.copy()
        np.add.at(belief, target, messages)
        leaving = (belief[source] - messages[back])[:, :, None] + weight
        high = leaving.max(axis=1, keepdims=True)
        fresh = _normal(np.log(np.exp(leaving - high).sum(axis=1)) + high[:, 0])
        messages = 0.5 * messages + 0.5 * fresh
    np.add.at(scores, target, messages)
    return np.exp(_normal(scores))


def _plausible(text: str, kind: int) -> bool:
    digits = len(_NOT_DIGIT.sub("", text))
    return (("@" in text), digits >= 4 and text.count(".") == 3, 12 <= digits <= 19, 7 <= digits <= 15)[kind]


def find_spans(texts: list[str], field: Field) -> list[list[tuple[int, int, int, bool]]]:
    """(start, end, kind number, whether a pattern found it) of all personal data in each text."""
    marked = [k for k, text in enumerate(texts) if _MARKED.search(text)]
    found = [[] for _ in texts]
    graph = build_graph([texts[k] for k in marked])
    chances = label_chances(graph, field)
    label = np.where(chances.max(axis=1) >= SURE, chances.argmax(axis=1), 0)
    next_to = np.zeros(len(label) + 1, bool)
    next_to[graph.links[graph.links[:, 2] == 0, 1]] = True
    first = np.searchsorted(graph.document, np.arange(len(marked) + 1))
    for document, k in enumerate(marked):
        text, spans = texts[k], [(*span, True) for span in find_patterns(texts[k])]
        exact = list(spans)
        node = first[document]
        while node < first[document + 1]:
            last = node
            while last + 1 < first[document + 1] and next_to[last + 1] and label[last + 1] == label[node]:
                last += 1
            start, end, kind = int(graph.start[node]), int(graph.end[last]), int(label[node]) - 1
            if kind >= 0 and _plausible(text[start:end], kind) and not any(
                    a < end and b > start for a, b, *_ in exact):
                spans.append((start, end, kind, False))
            node = last + 1
        found[k] = sorted(spans, key=lambda span: (span[0], span[2]))
    return found


def fit_personal_data(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Field:
    """Fit the field to texts with a digit or an at sign from at most ``training_documents`` documents.

    A text longer than ``TRAINING_CHARS`` is represented by a stretch of that length, taken
    from a place that its hash gives.
    """
    spare = F.length("text") - TRAINING_CHARS
    start = F.when(spare > 0, F.pmod(F.xxhash64("text"), spare) + 1).otherwise(1).cast("int")
    marked = docs.select("doc_id", F.substring(F.col("text"), start, F.lit(TRAINING_CHARS)).alias("text")) \
        .where(F.col("text").rlike("[0-9@]"))
    return fit_field([row.text for row in bounded_sample(marked, ["doc_id", "text"], training_documents).collect()])


def personal_spans(text: Column, field: Field) -> Column:
    """Array of (start, end, kind, exact) in code points, by start and kind; none for null."""

    @F.arrow_udf("array<struct<start:int,end:int,kind:string,exact:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(texts), 500):
            part = [t or "" for t in texts.slice(start, 500).to_pylist()]
            found += [[{"start": a, "end": b, "kind": KINDS[k], "exact": exact}
                       for a, b, k, exact in row] for row in find_spans(part, field)]
        return pa.array(found, pa.list_(pa.struct([
            ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("exact", pa.bool_())])))

    return spans(text)


def mask_personal_data(text: Column, field: Field) -> Column:
    """The text with every find replaced by its kind, as in ``<phone>``; null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(texts), 500):
            part = texts.slice(start, 500).to_pylist()
            for whole, spans in zip(part, find_spans([t or "" for t in part], field)):
                pieces, at = [], 0
                for a, b, kind, _ in spans:
                    if a >= at:
                        pieces += [whole[at:a], f"<{KINDS[kind]}>"]
                    at = max(at, b)
                out.append(whole if whole is None else "".join(pieces) + whole[at:])
        return pa.array(out, pa.string())

    return masked(text)
