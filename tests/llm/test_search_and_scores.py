"""Search against brute force; models against held-out rows; archives by a
round trip.  All texts are made up for the test."""

import gzip
import hashlib
import io
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitewatch.llm import tables
from sitewatch.llm.licenses import KNOWN_LICENSES, scan_licenses
from sitewatch.llm.lm_scoring import packed, score_texts, slice_counts
from sitewatch.llm.topk import top_inner_products
from sitewatch.llm.toxicity import fit_toxicity, score_toxicity, segments
from sitewatch.llm.warc import archive_round_trip, read_archives, records, write_archives
from sitewatch.session import new_run_dir


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = {i: (rng.normal(size=12) * rng.choice([0.1, 1])).astype(np.float32) for i in range(300)}
    vectors |= {300 + i: vectors[7] for i in range(9)}  # ties
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    rows += [(400, None, "x"), (450, [1.0, None], "x"), (500, [math.nan] * 12, "x"), (550, [math.inf] * 12, "x"), (600, [], "x")]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    rows += [row for row in rows if row[0] in (0, 7, 50, 303)] * 8  # repeated queries and neighbours
    whole = {i: np.floor(256 * v.astype(float)).astype(int) for i, v in vectors.items()} | {600: np.zeros(12, int)}
    want = []
    for q in [i for i in whole if i % 50 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = top_inner_products(frame, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert top_inner_products(frame.limit(0), F.lit(True)).count() == 0


def best_total(scores):
    return max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)


def test_segments_hold_the_best_one():
    rng = random.Random(3)
    for _ in range(200):
        scores = [rng.choice([-0.5, -0.5, -0.5, 2.0, 1.0, -3.0]) for _ in range(rng.randrange(1, 14))]
        at = [i for i, s in enumerate(scores) if s != -0.5]
        found = segments(at, [scores[i] for i in at], gap=0.5)
        assert all(total == pytest.approx(sum(scores[a : b + 1])) for a, b, total in found)
        if best_total(scores) > 0:
            assert max(total for _, _, total in found) == pytest.approx(best_total(scores))


def test_segments_of_a_long_text():
    scores = [1.0, -3.0] * 150_000  # each segment starts from a lower total than all before
    assert len(segments(range(len(scores)), scores)) == 150_000
    assert len(segments(range(len(scores)), [1.0, -0.5] * 150_000)) == 1


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choices("abcdefg", k=5)) for _ in range(300)]
    rude = ["gorfel", "gorfelig", "snarpt"]
    rows, labels = [], []
    for i in range(900):
        words, toxic = rng.choices(plain, k=rng.randrange(5, 80)), int(i % 5 == 0)
        if toxic:
            words[1:3] = rng.choices(rude, k=3)
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame([*rows, (2000, None), (2001, "Gorfelung, snarpt! " + "so " * 9)], "doc_id bigint, text string")
    truth = spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, truth.where("doc_id % 3 != 1 or doc_id is null"))
    scores = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    held_out = [(scores[i]["score"] >= 0.7, bool(toxic)) for i, toxic in labels if i % 3 == 1]
    assert all(a == b for a, b in held_out)
    assert scores[2000]["score"] < 0.5 and scores[2001]["score"] > 0.7
    passage = scores[2001]["passages"][0]
    assert (passage["start"], passage["end"]) == (0, len("Gorfelung, snarpt"))
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), truth)).count() == 0


def test_language_scores(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioklmnrst", k=rng.randrange(2, 7))) for _ in range(60)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    texts = {i: line(rng.randrange(1, 60)) for i in range(400)} | {400: None, 401: "", 402: "ZZ\tqq  zz", 403: " ".join("".join(rng.choices("bcdfghjpqvwxyz", k=6)) for _ in range(30))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in score_texts(docs, (F.col("doc_id") % 7 != 2) & (F.col("doc_id") < 400), head_words=20).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 7 != 2 and i < 400 for w in ws)
    n = sum(counts.values())
    for i, ws in tokens.items():
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in ws))
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(ws), sum(w in counts for w in ws))
        assert found[i]["train_tokens"] == n and found[i]["score"] < 0
    usual = np.mean([found[i]["bits_per_byte"] for i in range(2, 400, 7)])
    assert usual < 3 < found[403]["bits_per_byte"]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_rare_contexts_of_much_text_count(spark):
    letters = np.random.default_rng(5).integers(97, 123, (1000, 5000), np.uint8)
    texts = [row.tobytes().decode() for row in letters]
    rows = [(i, text) for i, text in enumerate(texts * 2)] + [(5000 + i, text) for i, text in enumerate(texts[:100])]
    scores = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8), F.col("doc_id") < 5000)
    assert scores.where("doc_id >= 5000").agg(F.max("bits_per_byte")).first()[0] < 1


def test_counts_of_a_slice_take_few_copies():
    rng = np.random.default_rng(2)
    chunks = [np.unique(rng.integers(0, 1 << 20, 50_000)).astype(np.uint64) for _ in range(20)]
    table = pa.table({"keys": [packed(c) for c in chunks], "counts": [packed(np.full(len(c), 3, np.uint32)) for c in chunks]})
    tracemalloc.start()
    codes, counts = slice_counts(table)[-2:]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    values, n = np.unique(np.concatenate(chunks), return_counts=True)
    assert codes.tolist() == values.tolist() and counts.tolist() == (3 * n).tolist()
    assert peak < 5 * 8 * sum(map(len, chunks))


def test_licences_by_canonical_text(spark):
    rows = [
        (1, "licenced under the APACHE licence - version 2.0"),
        (2, "Some text.\nReleased under the MIT License.\nCopyright 2020 A. Person"),
        (3, "Released under the MIT License. Not."),
        (4, None),
        (5, ""),
        (6, "Copyright (c) 2021 A. Person\nReleased under the MIT License."),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["notices"]) for r in found) == [
        (1, "Apache-2.0", ["Apache-2.0"]),
        (2, None, ["MIT"]),
        (3, None, []),
        (4, None, []),
        (5, None, []),
        (6, "MIT", ["MIT"]),
    ]


def test_full_licences_and_file_headers(spark):
    header = """
     * Copyright The Example Authors
     *
     * Licensed under the Apache License, Version 2.0 (the "License");
     * you may not use this file except in compliance with the License.
     * You may obtain a copy of the License at
     *
     *     https://www.apache.org/licenses/LICENSE-2.0
     *
     * Unless required by applicable law or agreed to in writing, software
     * distributed under the License is distributed on an "AS IS" BASIS,
     * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
     * See the License for the specific language governing permissions and
     * limitations under the License."""
    bsd = """BSD 2-Clause License

Copyright (c) 2019, Jane Doe
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    mit = next(text for name, text in KNOWN_LICENSES if name == "MIT" and len(text) > 500)
    mit = mit.replace("MIT License ", "MIT License\n\nCopyright (c) Jane Doe\n\n")
    third = """3. Neither the name of Invented Widgets, Inc. nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission.

THIS SOFTWARE IS PROVIDED BY INVENTED WIDGETS, INC."""
    named = bsd.replace("2-Clause", "3-Clause").replace("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS", third)
    named = named.replace("SHALL THE COPYRIGHT HOLDER OR", "SHALL INVENTED WIDGETS, INC. OR")
    rows = [(1, header), (2, bsd), (3, mit), (4, bsd.replace("binary", "any")), (5, named), (6, "Licenced under CC BY 4.0")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["license"] for r in found} == {1: "Apache-2.0", 2: "BSD-2-Clause", 3: "MIT", 4: None, 5: "BSD-3-Clause", 6: "CC-BY-4.0"}


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_archive_round_trip(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    long = "ä\r\n\r\n" * 400
    pages = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "", 9: long, 8: "z" * 3_000_000}
    rows = [(i, None if i == 5 else f"http://a.example/{i} x\r\n", html) for i, html in pages.items()]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r for r in archive_round_trip(frame).collect()}
    for i, html in pages.items():
        raw, revisit = (html or "").encode(), i in (1, 2)
        want = (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None)
        assert tuple(found[i][c] for c in ("payload_bytes", "payload_digest", "record_type", "refers_to")) == want
    archives = write_archives(frame, new_run_dir(spark, "warc-test"))
    payloads = {r["page_id"]: r["payload"] for r in read_archives(archives).collect()}
    assert payloads[1] is None and payloads[9] == long.encode()
    assert archive_round_trip(frame.limit(0)).count() == 0


def test_damaged_archive_is_an_error(spark):
    folder = new_run_dir(spark, "warc-test")
    page = spark.createDataFrame([(1, "http://a.example", "hello")], "page_id bigint, url string, html string")
    path = write_archives(page, folder).first()["archive"].removeprefix("file:")
    content = open(path, "rb").read()
    assert len(list(records(io.BytesIO(content * 2)))) == 2
    with pytest.raises(ValueError):
        list(records(io.BytesIO(content[:-12])))
    with pytest.raises(ValueError):
        list(records(io.BytesIO(gzip.compress(gzip.decompress(content).replace(b"hello", b"jello")))))
