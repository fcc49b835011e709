"""Licence notices against a plain search, and licence expressions worked by hand."""

import re

from halfstep.llm.licenses import BASE, evaluate, scan


def test_expressions():
    assert evaluate("mit") == ({"mit"}, 0.9)
    assert evaluate("mit or gpl-2.0-only and apache-2.0") == ({"mit", "gpl", "apache"}, 0.9)
    assert evaluate("(mit or gpl-2.0-only) and agpl-3.0") == ({"mit", "gpl", "agpl"}, 0.3)
    assert evaluate("gpl-2.0-only with classpath-exception-2.0 or agpl-3.0") == ({"gpl", "agpl"}, 0.5)
    assert evaluate("mit and") is None and evaluate("(mit") is None and evaluate("") is None
    # Words that name no licence belong to the text behind the tag.
    assert evaluate("see licence file") is None and evaluate("mit and enjoy") == ({"mit"}, 0.9)


def test_notices_equal_plain_search(spark, documents, prose):
    rows = [(1, None), (2, ""), (3, "mit"), (4, "License. MIT  license, MIT License"), (5, "the GNU General\nPublic -- License v3 and CC BY-NC 4.0"),
            (6, "SPDX-License-Identifier: (MIT OR Apache-2.0)\ngpl"), (7, prose(1, 40_000) + " Apache License"), (8, "cc"), (9, "by é Apache éLicense apache license"), (9, "cc by")]
    for r, (i, text) in zip(scan(documents(rows).selectExpr("*", "1 as labels")).orderBy("doc_id", "n_words").collect(), sorted(rows, key=lambda r: (r[0], -len(r[1] or "") if r[0] != 9 else len(r[1])))):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(k, label) for phrase, label in BASE.items() for k in range(len(words)) if words[k:k + phrase.count(" ") + 1] == phrase.split()]
        assert (r.doc_id, r.n_words, r.n_base) == (i, len(words), len(found))
        assert (r.first_word, r.last_word) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in found})) and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert i != 6 or r.labels == "apache,mit"
    assert scan(documents([])).count() == 0
