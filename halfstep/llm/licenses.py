"""Finding licence notices and identifier tags in texts.

One automaton (Aho-Corasick) looks for all phrases at once over the words of a
text. Behind an identifier tag stands a licence expression; a shunting-yard
parser evaluates its and, or and with.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep.llm.texts import LOWER, slices, word_spans

#: Words are digits, a-z and everything beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
NOTICES = BASE | {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl", "mozilla public license": "mpl",
    "bsd license": "bsd", "isc license": "isc", "creative commons attribution": "cc-by", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd", "cc0": "cc0", "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: How freely a text under each licence may be used again, from 0 to 1.
FREEDOM = {
    "cc0": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.9, "cc-by": 0.8, "mpl": 0.6, "cc-by-sa": 0.5, "lgpl": 0.5,
    "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
_BINDS = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str | None:
    """The licence family of an identifier, such as gpl for gpl-2.0-or-later; None for other words."""
    for name in sorted(FREEDOM, key=len, reverse=True):
        if identifier == name or identifier.startswith(name + "-"):
            return name
    return None


def evaluate(expression: str) -> tuple[frozenset[str], float] | None:
    """Families named by a licence expression, and how free it leaves the user.

    ``or`` lets the user choose the freer side, ``and`` binds to both, and
    ``with`` adds an exception, whatever its name, to the licence before it. The
    expression ends where other words begin. None if malformed.
    """
    values: list[tuple[frozenset[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        sign, right, left = waiting.pop(), values.pop(), values.pop()
        if sign == "with":
            values.append((left[0], min(1.0, left[1] + 0.1)))
        else:
            values.append((left[0] | right[0], (max if sign == "or" else min)(left[1], right[1])))

    value_next, words_follow = True, False
    for token in re.findall(r"[()]|[a-z0-9.+-]+", expression):
        if token == "(" and value_next:
            waiting.append(token)
        elif token == ")" and not value_next:
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif token in _BINDS and not value_next:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                apply()
            waiting.append(token)
            value_next = True
        elif token not in _BINDS and token not in "()" and value_next:
            name = family(token)
            if name is None and (not waiting or waiting[-1] != "with"):
                words_follow = True
                break
            values.append((frozenset([name] if name else []), FREEDOM.get(name, 0.5)))
            value_next = False
        else:
            break  # prose goes on behind the expression
    if value_next:
        # An and or or before other words belongs to them.
        if not words_follow or not values or waiting[-1] not in _BINDS:
            return None
        waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            return None
        apply()
    return values[0]


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(batches):
    phrases = automaton()
    for batch in batches:
        for part in slices(batch.column("text")):
            data = LOWER[part.data]
            starts, ends, first = word_spans(data, part.offsets, WORD_BYTES)
            # The words with one blank before, between and after them.
            places = np.zeros(len(starts) + 1, np.int64)
            np.cumsum(ends - starts + 1, out=places[1:])
            plain = np.full(places[-1] + 1, 32, np.uint8)
            inside = WORD_BYTES[data]
            plain[np.arange(places[-1] - len(starts)) + np.repeat(np.arange(1, len(starts) + 1), ends - starts)] = data[inside]
            hits: dict[int, list[tuple[int, str]]] = {}
            for end, phrase in phrases.iter(plain.tobytes().decode("latin-1")):
                word = int(np.searchsorted(places, end - len(phrase) - 1))
                text = int(np.searchsorted(first, word, side="right")) - 1
                if word + phrase.count(" ") < first[text + 1]:
                    hits.setdefault(text, []).append((word, phrase))
            rows = []
            for k in range(part.stop - part.start):
                own = hits.get(k, [])
                base = [(word - int(first[k]), BASE[phrase]) for word, phrase in own if phrase in BASE]
                labels, freedom = {NOTICES[phrase] for _, phrase in own if phrase != TAG}, []
                for word, phrase in own:
                    if phrase == TAG:
                        rest = data[ends[word + 2]:part.offsets[k + 1]].tobytes().split(b"\n", 1)[0]
                        if value := evaluate(rest.decode("ascii", "replace")):
                            labels |= value[0]
                            freedom.append(value[1])
                freedom += [FREEDOM[NOTICES[phrase]] for _, phrase in own if phrase != TAG]
                rows.append((int(first[k + 1] - first[k]), len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                             ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)), min(freedom, default=0.0)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.start, part.stop - part.start), *(pa.array(c, kind) for c, kind in zip(zip(*rows), kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan(docs: DataFrame) -> DataFrame:
    """Licence findings for each row of (doc_id, text), other columns unread.

    n_words; n_base, first_word and last_word: places of the four commonest
    notices, by number and position of their first word; base_labels: their
    licences; labels: with all other notices and tagged expressions; score: how
    free the strictest finding leaves the user, 0 without any. Null and empty
    texts have no words. Each row is judged by itself, so repeated rows and
    empty tables are nothing special.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence findings in all documents."""
    return scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
