"""Near-duplicates, nearest vectors, fingerprints, archives, mixing, packing and licences on small rows."""

import base64
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import fingerprint, licenses, mixing, nearest, packing, simhash, warc
from marketlake.llm.components import smallest_reachable

DOCS = "doc_id long, text string, source string, bits string"


def test_near_duplicates_equal_pairwise_comparison(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(40):
        base = list(rng.choice(words, 60))
        for copy in range(5):
            text = base.copy()
            if copy:
                text[rng.integers(60)] = "changed"
            rows.append((len(rows), " ".join(text), "s", "x"))
    rows += [(900, None, None, None), (901, "", "s", "x"), (901, "", "s", "x"), (902, "One", "s", "x"), (903, "one", "s", "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    marks = {r[0]: simhash.fingerprint(r[1] or "") for r in rows}
    parent = {k: k for k in marks}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in marks:
        for b in marks:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= 3:
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    assert len(got) == len(rows)
    assert all((r.fingerprint, r.component_id) == (f"{marks[r.doc_id]:016x}", find(r.doc_id)) for r in got)
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_crowded_keys_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 10)
    nodes = [(i, (1 << i % 10) | (1 << 10 + i // 10)) for i in range(100)]  # few bits apart in a row
    links = simhash.close_pairs(spark.createDataFrame(nodes, "id long, bits long"))
    assert {r.smallest for r in smallest_reachable(links).collect()} == {0}
    assert smallest_reachable(links).count() == 99


def test_long_chains_become_one_group(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    groups = smallest_reachable(links).collect()
    assert len(groups) == 199 and {g.smallest for g in groups} == {1}


def test_nearest_vectors_recall_and_odd_vectors(spark):
    x = np.random.default_rng(2).normal(size=(600, 32))
    x[5] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [None] * 32), (1004, [1.0, 2.0])]
    indexed = nearest.index(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert indexed.count() == 601
    got = defaultdict(list)
    for r in nearest.search(indexed, indexed.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(np.linalg.norm(x[r.query_id] - x[r.vec_id]))
    hits = 0
    for q in range(0, 600, 20):
        d = np.linalg.norm(x - x[q], axis=1)
        d[q] = np.inf
        hits += len(set(np.argsort(d)[:5].tolist()) & set(got[q]))
    assert hits >= 0.95 * 150
    assert nearest.search(indexed.limit(0), indexed.limit(0)).count() == 0


def test_trees_locate_edits():
    a = fingerprint.build_tree("one\ntwo\n\nthree\nfour")
    b = fingerprint.build_tree("one\ntwo\n\nthree\nFOUR")
    assert a.root == fingerprint.build_tree("one\ntwo\n\nthree\nfour").root != b.root
    assert fingerprint.differences(a, b) == [(1, 1)] and fingerprint.differences(a, a) == []
    assert fingerprint.build_tree("a\n\nb").root != fingerprint.build_tree("a\nb").root
    assert 0 < fingerprint.likeness(a, b) < 1 == fingerprint.likeness(a, a)
    assert fingerprint.likeness(fingerprint.build_tree(""), b) == 0


def test_each_row_meets_the_next_one(spark):
    rows = [(i * 7 % 101, f"t{i * 7 % 101:03}", "s", "b") for i in range(101)] + [(None, None, None, None), (50, "t050", "s", "b")]
    out = fingerprint.compare_with_next(spark.createDataFrame(rows, DOCS), lambda a, b: (a, b), "own string, next string").collect()
    order = sorted(((-1 if r[0] is None else r[0], r[1] or "") for r in rows))
    texts = [t for _, t in order]
    assert Counter((r.own, r.next) for r in out) == Counter(zip(texts, texts[1:] + texts[:1]))
    empty = spark.createDataFrame([], DOCS)
    assert fingerprint.compare_with_next(empty, lambda a, b: (a, b), "own string, next string").count() == 0


def test_archives_keep_repeated_payloads_once(spark, scratch_dir):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 10
    rows = [(3, "http://a/ b", page), (1, None, page), (2, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", "x")]
    rows += [(6, "u", page), (6, "u", page.upper())]  # one page_id with two payloads
    path = scratch_dir + "/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = warc.read_archives(spark, path).collect()
    assert sorted((r.record_type, r.payload) for r in records if r.page_id == 6) == [("response", page.upper().encode()), ("revisit", None)]
    got = {r.page_id: r for r in records}
    assert got[1].payload == page.encode() and got[1].record_type == "response"
    assert (got[3].record_type, got[3].refers_to, got[3].payload) == ("revisit", 1, None)
    assert got[3].payload_bytes == len(page.encode()) and got[3].payload_digest == got[1].payload_digest
    assert [got[k].record_type for k in (2, 4, 5, None)] == ["response"] * 4 and got[5].payload == b""


def test_mix_reaches_targets(spark):
    rows = [(i, "word " * (i % 50), ["a", "b", "c", None][min(i % 7, 3)], "x") for i in range(700)] + [(900, None, "a", "x"), (901, " ", "d", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(docs).collect()
    source = {r[0]: r[2] for r in rows}
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = (r.target, r.source_size)
    total = sum(r.size for r in mixed)
    assert len(mixed) == len(rows) and sum(t for t, _ in target.values()) == pytest.approx(total)
    for name, (wanted, size) in target.items():
        assert wanted <= 3 * size + 1e-6 and taken[name] == pytest.approx(wanted, rel=0.03, abs=5)
    assert mixing.mix(docs.limit(0)).count() == 0
    out = mixing.mixed_documents(docs, mixing.mix(docs))
    assert out.columns == docs.columns
    assert out.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_small_sources_beside_large_ones_reach_their_targets(spark):
    sizes = {"a": 60, "b": 300, "c": 1100, "d": 2100}
    small = spark.createDataFrame([(i, "word " * n, name) for i, (name, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    large = spark.range(100, 170).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.lit(50_000)).alias("text"), F.lit("e").alias("source"))
    larger = large.select(F.col("doc_id") + 100, "text", F.lit("f"))
    mixed = mixing.mix(small.union(large).union(larger)).collect()
    for r in mixed:
        if r.doc_id < len(sizes):
            assert r.taken == round(r.target) == 3 * r.size
    assert sum(r.taken for r in mixed) == pytest.approx(sum(r.size for r in mixed), abs=6)


@pytest.mark.parametrize("length", [16, 64])
def test_packed_pieces_hold_every_token_once(spark, length):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = ["Some  wörds, here!", None, "", "long text " * 200, "a\x01b c", "<|endoftext|> X", "same", "same"] + [f"document {i} " * (i % 9) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "s", "b") for i, t in enumerate(texts)], DOCS).coalesce(2)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, length=length).collect():
        pieces[r.doc_id].append((r.start, bytes(r.tokens)))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        wanted = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN], "<u4").tobytes()
        assert zlib.crc32(b"".join(t for _, t in sorted(pieces[i]))) == zlib.crc32(wanted)
    fills = []
    for window in windows.values():
        fills.append(0)
        for offset, size in sorted(window):
            assert offset == fills[-1]
            fills[-1] += size
    assert max(fills) <= length and sum(f < length for f in fills) <= 2


def test_words_tokenized_in_groups_equal_whole_texts():
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    texts = [
        "", " ", "a \x01 b", "x\x01y z", "<|endoftext|> A b", "don't it's we'll 've 12ab3 a\x85b a\u00a0b c\u3000d a--b",
        "日本語 テスト ñandú É e\u0301a İstanbul", "हिन्दी में", "\ufeffx \u200bq 🙂🙂 ok", "ǅ ß ﬁ ٣٤ Ⅷ x²", "\u0301 b \x1c c",
    ]
    for ids, text in zip(tokens.encode(pa.array(texts)), texts):
        assert ids.tolist() == [*tokens.tokenizer.encode(text, add_special_tokens=False).ids, packing.END_TOKEN]


def test_licences_by_their_sentences(spark):
    mit = "\n".join(licenses.SENTENCES[k].replace(" copy,", " copy,\n") for k in ("mit-grant", "mit-condition", "mit-warranty"))
    texts = [mit, "No end\nReleased under the MIT License.", "The MIT License is short.", "LICENSED under the Apache\nLicense, Version 2.0.", None, ""]
    texts.append(licenses.SENTENCES["mit-condition"] + " " + licenses.SENTENCES["mit-grant"])
    docs = spark.createDataFrame([(i, t, "s", "b") for i, t in enumerate(texts)], DOCS).withColumn("licenses", F.lit(1))
    found = [r.licenses for r in licenses.scan(docs).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["MIT"], [], ["Apache-2.0"], [], [], []]


@pytest.mark.parametrize("sign", ["# ", " * ", "// ", ""])
@pytest.mark.parametrize("between", ["", "\n"])
def test_license_headers_in_comments(spark, sign, between):
    header = (
        f"Copyright 2024 Example\n{between}Licensed under the Apache License, Version 2.0 (the \"License\");\n"
        "you may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n\n"
        "    http://www.apache.org/licenses/LICENSE-2.0\n"
    )
    text = "".join(f"{sign}{line}".rstrip() + "\n" for line in header.splitlines()) + "import os\n"
    row = licenses.scan(spark.createDataFrame([(1, text, "s", "b")], DOCS)).first()
    assert row.licenses == ["Apache-2.0"] and row.license_sentences[0] == "apache-grant"


def test_common_licences_and_wordings(spark):
    stated = {
        "This project is licensed under the terms of the MIT license.": "MIT",
        "Distributed under the BSD 3-Clause License, see LICENSE for details.": "BSD-3-Clause",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "Released under the GNU GPL v2 or later.": "GPL-2.0-or-later",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy is missing": "MPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to Example.": "CC0-1.0",
        licenses.SENTENCES["lgpl-grant-2.1"]: "LGPL-2.1-or-later",
        licenses.SENTENCES["agpl-grant"]: "AGPL-3.0-or-later",
        licenses.SENTENCES["isc-grant"]: "ISC",
        " ".join(licenses.SENTENCES[k] for k in ("bsd-grant",)) + "\n" + "\n".join(licenses.SENTENCES[k] for k in ("bsd-source", "bsd-binary", "bsd-names")).replace("the copyright holder", "Example Inc"): "BSD-3-Clause",
    }
    docs = spark.createDataFrame([(i, t, "s", "b") for i, t in enumerate(stated)], DOCS)
    assert [r.licenses for r in licenses.scan(docs).orderBy("doc_id").collect()] == [[name] for name in stated.values()]


def test_notices_by_name_and_identifier(spark):
    stated = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "# SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": ["Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0": ["GPL-2.0-only"],
        "Licensed under MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Dual licensed under the MIT license or the Apache License, Version 2.0, at your option.": ["Apache-2.0", "MIT"],
        "License: MIT": ["MIT"],
        "This project uses the MIT license": ["MIT"],
        "Code is licensed under the MIT License": ["MIT"],
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n": ["Apache-2.0"],
        "Mozilla Public License Version 2.0\n==================================\n": ["MPL-2.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["LGPL-3.0-only"],
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007": ["AGPL-3.0-only"],
        "This code is not released under the MIT License.": [],
        "License: see below": [],
        "This project uses the MIT approach or a licence.": [],
        "Licensed under MIT or whatever you like.": [],
    }
    docs = spark.createDataFrame([(i, t, "s", "b") for i, t in enumerate(stated)], DOCS)
    found = [r.licenses for r in licenses.scan(docs).orderBy("doc_id").collect()]
    assert dict(zip(stated, found)) == stated


def test_likeness_by_the_tree_equals_counting_all_phrases():
    rng = random.Random(31)
    word = lambda: rng.choice(["a", "bb", "ccc,", "dd.", "e\u0301", "\n", "\n\n", " \n\n  ", "\t"])
    texts = ["", " ", "\n\n", *[" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60)]]
    texts += [a + "\n\n" + b for a, b in zip(texts[3:], texts[4:])]

    def phrases(text):
        marks = base64.b64decode(fingerprint.build_tree(text).text().split(":")[1])
        return Counter(marks[i : i + fingerprint.MARK_BYTES] for i in range(0, len(marks), fingerprint.MARK_BYTES))

    for a in texts:
        for b in texts:
            left, right = phrases(a), phrases(b)
            total = (left + right).total()
            wanted = 1.0 if a == b else 2 * (left & right).total() / total if total else 0.0
            assert fingerprint.likeness(fingerprint.build_tree(a), fingerprint.build_tree(b)) == wanted
