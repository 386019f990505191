"""Licence scan, source mix and packing against plain Python and their promises."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from textloom.llm import packing
from textloom.llm.license_scan import scan_licenses
from textloom.llm.packing import fullest, pack_documents
from textloom.llm.source_mixing import mix_sources, mixed_rows

from .texts import lower, ordered, rows, table, words


def test_license_scan(spark):
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    expected = []
    for r in rows():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r[1]))
        places = [(i, k) for k, p in phrases.items() for i in range(len(w)) if w[i:i + len(p)] == p]
        at = [i for i, _ in places]
        expected.append((r[0], len(w), len(at), min(at, default=None), max(at, default=None),
                         ",".join(sorted({k for _, k in places}))))
    found = scan_licenses(table(spark)).collect()
    assert ordered(r[:6] for r in found) == ordered(expected)
    assert {r.labels for r in found if r.score > 0} == {"mit,mit-notice", "gpl,gpl-3.0"}
    assert scan_licenses(table(spark, [])).count() == 0


def test_published_notices_of_the_gpl_family(spark):
    notice = ("This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {}"
              "General Public License as published by\n# the Free Software Foundation{} version {}")
    later = " of the License, or\n# (at your option) any later version."
    texts = {
        "gpl,gpl-2.0": [notice.format(";", "", "; either", 2) + later, notice.format(";", "", ";", 2) + "."],
        "gpl,gpl-3.0": [notice.format(":", "", ", either", 3) + later, notice.format(":", "", ",", 3) + "."],
        "gpl,lgpl-3.0": [notice.format(":", "Lesser ", ", either", 3) + later, notice.format(":", "Lesser ", ",", 3) + "."],
        "gpl": ["GNU General Public License", "the General Public License, either version 3"],
        "": ["published by the foundation"] * 9,
    }
    data = [(label, text) for label, some in texts.items() for text in some]
    found = scan_licenses(spark.createDataFrame(data, "doc_id string, text string")).collect()
    assert len(found) == len(data) and all(r.labels == r.doc_id for r in found)
    assert all(r.n_base == (r.doc_id != "") for r in found)


def test_published_short_notices(spark):
    redistribution = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    lesser = ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
              "either version 2.1 of the License")
    texts = {
        "apache-2.0": "// SPDX-License-Identifier: Apache-2.0",
        "mit-notice": "# SPDX-License-Identifier: MIT",
        "gpl-2.0": "/* SPDX-License-Identifier: GPL-2.0-only */",
        "gpl,lgpl-2.1": lesser,
        "cc-by-4.0": "under a Creative Commons Attribution 4.0 International License.",
        "cc-by-sa-4.0": "under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "bsd,bsd-2-clause": redistribution + " ... other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY",
        "bsd,bsd-3-clause": redistribution + " ... materials provided with the distribution.\n3. Neither the name of the copyright "
                            "holder nor the names of its contributors may be used to endorse or promote products derived "
                            "from this software without specific prior written permission.\nTHIS SOFTWARE IS PROVIDED BY",
        "": "a license identifier by 2 0",
    }
    found = scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {label: label for label in texts}


def test_source_mix(spark):
    mix = mix_sources(table(spark)).select("row.source", "row.text", "size", "source_size", "target", "taken").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in mix:
        assert r["size"] == len(words(r.text)) and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    copies = max(Counter(map(str, rows())).values())
    assert all(target[s] <= 3 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= copies for s in sizes)
    free = {s: target[s] / w for s, w in zip(["a", "b", "c", None], (1, 2, 3, 1), strict=True) if target[s] < 3 * sizes[s]}
    assert max(free.values()) - min(free.values()) < 1e-6
    texts = mixed_rows(mix_sources(table(spark))).collect()
    assert sum(len(words(r.text)) for r in texts) == sum(taken.values())
    assert mix_sources(table(spark, [])).count() == 0


def test_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = Tokenizer.from_file(path).encode_batch([r[1] or "" for r in rows()], add_special_tokens=False)
    expected = []
    for r, e in zip(rows(), encoded, strict=True):
        ids = np.array([*e.ids, 0], "<u4")
        expected += [(r[0], i // 2048, i, len(ids[i:i + 2048]), zlib.crc32(ids[i:i + 2048].tobytes()))
                     for i in range(0, len(ids), 2048)]
    found = pack_documents(table(spark), path).collect()
    assert ordered(r[:5] for r in found) == ordered(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= 1 + -(-sum(r.length for r in found) // 2048)
    assert pack_documents(table(spark, []), path).count() == 0


def test_fullest_choice_is_the_best_sum():
    counts = {7: 2, 5: 1, 4: 3}
    sums = {7 * a + 5 * b + 4 * c for a in range(3) for b in range(2) for c in range(4)}
    for room in range(40):
        chosen = fullest(counts, room)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_encoding_remembers_few_words(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    with open(path, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    texts = [f" Often  Ünder\tit's (w{chr(97 + i % 26)}{chr(97 + i // 26)}) {i}th,\u00a0end. " for i in range(200)]
    found = [words.encode(pa.array(texts[i:i + 2], pa.large_string())) for i in range(0, 200, 2)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for pair in found for ids in pair] == [e.ids for e in expected]
    assert len(words._ids) + len(words._older) < 200


def test_few_new_words_are_encoded_at_a_time(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "NEW_WORDS", 7)
    with open(path, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    given = []

    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            given.append(sum(len(t.split()) for t in texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    words._tokenizer, words._plain = Watched(words._tokenizer), Watched(words._plain)
    text = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)} {i}th" for i in range(100))
    found = np.frombuffer(words.encode(pa.array([text], pa.large_string()))[0], "<u4").tolist()
    assert found == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert max(given) == 7 and sum(given) == 200
