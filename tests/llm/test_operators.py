"""Each operator against its plain version, on stored tables and on odd rows made up for the tests."""

from __future__ import annotations

import json
import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from follownet.llm import (
    byte_bpe,
    contamination,
    embedding_dedup,
    licenses,
    line_dedup,
    quality,
    simhash_dedup,
    substring_dedup,
    token_counts,
    url_filter,
)
from tests.llm import brute

COMMON = "one line that is found in very many of the documents here and goes on for a while"


def odd_texts() -> list[tuple[int, str | None]]:
    """Made-up texts: null, empty and blank ones, copies, shared lines and passages, odd signs, and a long one."""
    rng = random.Random(3)
    words = ["alpha", "beta", "the", "of", "Gamma", "it's", "Ünï", "x", "42", "..", "delta\u00a0e", "日本", "🙂"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [None, "", " ", "\n\n", "a", "a b", "A  b", "the the the the", "the " * 40, "don't 're 'S \t\x0b\x1c end  ", "<|endoftext|> x", "x" * 3000]
    base = say(60)
    texts += [base, base, base.upper(), base + " more", say(5) + " " + base, base.replace("the", "an", 1)]
    texts += [f"{say(8)}\n  {COMMON} \n{say(3)}" for _ in range(12)] + [COMMON.upper()]
    texts += [say(20_000)] + [say(rng.randint(1, 80)) for _ in range(40)]
    return list(enumerate(texts))


@pytest.fixture(scope="module", params=["small", "odd"])
def docs(request, spark, sf_small):
    if request.param == "odd":
        return spark.createDataFrame(odd_texts(), "doc_id long, text string").repartition(3)
    return spark.read.parquet(f"{sf_small}/documents.parquet")


def pairs(docs) -> list[tuple[int, str | None]]:
    return [tuple(r) for r in docs.select("doc_id", "text").collect()]


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_agrees_with_tiktoken(docs):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("ranks", pat_str=token_counts.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    expected = []
    for i, text in pairs(docs):
        ids = library.encode_ordinary(text or "")
        expected.append((i, len(ids), brute.sha(",".join(map(str, ids))), brute.sha(text or "")))
    assert rows(byte_bpe.round_trip(docs, path)) == sorted(expected)


def test_encoder_splits_like_the_pattern():
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("ranks", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = byte_bpe.Encoder(ranks), random.Random(5)
    parts = ["'s", "'ll", "'", "''", " ", "  ", "\n", "\t", "a", "the", "12", "½", "ß", "!!", "日本", "🙂", "'re", "'r", "'S", "\r\n", "aaaaaaa"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    ids, counts = encoder.encode(texts)
    ends = np.cumsum(counts)
    for text, n, end in zip(texts, counts, ends, strict=True):
        assert ids[end - n : end].tolist() == library.encode_ordinary(text), text


def test_decoder_joins_split_characters():
    tokens = [bytes([b]) for b in range(256)]
    ids = np.frombuffer("aé日🙂".encode(), np.uint8)
    assert byte_bpe.decode_ids(ids, tokens, block=1) == "aé日🙂"
    assert byte_bpe.decode_ids(ids[:-1], tokens, block=2) == "aé日\ufffd"


def test_token_counts_agree_with_the_library(docs):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = []
    for i, text in pairs(docs):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((i, len((text or "").encode()), n, n > 512))
    assert rows(token_counts.document_lengths(docs, path)) == sorted(expected)


def test_long_blanks_are_counted():
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.Counter(token_counts.load_encoding(file.read()))
    blank = " " * 2_000_000
    for text in (blank, f"a{blank}b", f"{blank}<|endoftext|>", f"a{blank}", ".\n" + "\t\u3000" * 9000 + "'re" + blank[:30_000] + "é", "x\x1c" + blank[:20_000] + "\x1cy"):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text[:5]


def test_vocabulary_out_of_merge_order_is_refused():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["merges"][5], spec["model"]["merges"][900] = spec["model"]["merges"][900], spec["model"]["merges"][5]
    with pytest.raises(ValueError):
        token_counts.load_encoding(json.dumps(spec))


def test_chunks_are_spliced_exactly():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoding = token_counts.load_encoding(file.read())
    counter, rng = token_counts.Counter(encoding, chunk=60, overlap=8), random.Random(2)
    parts = ["word", " ", "  ", "\n", "'re", "é", "日本", "<|endoftext|>", "<|endof", " the", "aaaa", "!!"]
    for k in range(800):
        text = "".join(rng.choices(parts[4 * (k % 3 == 0) :], k=rng.randint(0, 200)))
        assert counter.count(text) == len(encoding.encode(text, allowed_special="all")), text


@pytest.mark.parametrize("page_bytes", [2_000_000, 20_000])
def test_repeated_passages(docs, monkeypatch, page_bytes):
    monkeypatch.setattr(substring_dedup, "PAGE_BYTES", page_bytes)
    assert rows(substring_dedup.passage_report(docs)) == sorted(brute.repeated_words(pairs(docs)))


@pytest.mark.parametrize("hot", [None, 5])
def test_rows_of_a_hot_id_are_spread_over_pages(spark, monkeypatch, hot):
    monkeypatch.setattr(substring_dedup, "PAGE_BYTES", 100)
    shared = " ".join(f"w{i}" for i in range(20))
    table = spark.createDataFrame([(1, shared)] + [(hot, f"{shared} own {i}") for i in range(60)], "doc_id long, text string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = substring_dedup.drop_repeats(table).select("doc_id", "n_removed", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len({r.task for r in found if r.doc_id == hot}) > 1
    assert sorted(r.n_removed for r in found) == ([0] * 61 if hot is None else [0] + [20] * 60)


def test_fingerprint_groups(docs):
    assert rows(simhash_dedup.near_duplicates(docs)) == sorted(brute.fingerprint_groups(pairs(docs)))


def test_shards_lose_no_neighbour():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 3000)).astype(np.uint64)
    points = np.unique(np.concatenate([points, points ^ flips[0], points ^ flips[0] ^ flips[1]]))
    tree, shards = simhash_dedup.plan_shards(points[::7], 16)
    visits, home = [set() for _ in points], np.full(len(points), -1)
    for shard, found, at_home in simhash_dedup.route(tree, points, 2):
        if at_home:
            home[found] = shard
        for i in found:
            visits[i].add(shard)
    assert shards > 8 and (home >= 0).all()
    for i in range(0, len(points), 5):
        for j in np.flatnonzero(np.bitwise_count(points ^ points[i]) <= 2):
            assert home[i] in visits[j] or home[j] in visits[i]


def test_benchmark_passages(docs, spark, sf_small, monkeypatch):
    stored = [tuple(r) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    items = stored + [(900, COMMON), (901, "a b"), (902, ""), (903, None), (900, "Ünï x 42")]
    monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", 15)
    found = contamination.contamination_report(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found) == sorted(brute.passages(pairs(docs), items))


def test_shared_lines(docs):
    assert rows(line_dedup.line_report(docs)) == sorted(brute.shared_lines(pairs(docs)))


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(i, f"{COMMON}\nown {i}\n{COMMON}") for i in range(12)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs, keep_first=True).collect()}
    assert kept[0] == f"{COMMON}\nown 0" and all(kept[i] == f"own {i}" for i in range(1, 12))


def test_embedding_groups(spark):
    rng = random.Random(4)
    near = lambda v, by: [x + rng.gauss(0, by) for x in v]
    vectors = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(40)]
    vectors += [near(vectors[i % 5], 0.01 + 0.02 * (i % 16)) for i in range(80)] + [vectors[0], [2 * x for x in vectors[0]]]
    nan, inf = math.nan, math.inf
    vectors += [None, [], [0.0] * 12, [nan] * 12, [inf] + [1.0] * 11, [None] + [1.0] * 11, [1e-30] * 12, [1e30] * 12, [-1e30] * 12]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(4)
    single = [(r.vec_id, r.embedding) for r in table.collect()]
    assert rows(embedding_dedup.near_duplicates(table)) == sorted(brute.vector_groups(single))


def test_embedding_groups_in_many_tiles(spark, sf_small, monkeypatch):
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding")
    monkeypatch.setattr(embedding_dedup, "tile_rows", lambda *_: 40)
    assert rows(embedding_dedup.near_duplicates(table)) == sorted(brute.vector_groups([tuple(r) for r in table.collect()]))


@pytest.mark.parametrize("side", [40, 8192])
def test_embeddings_of_several_lengths(spark, monkeypatch, side):
    monkeypatch.setattr(embedding_dedup, "tile_rows", lambda *_: side)
    rng = random.Random(8)
    bases = [[rng.gauss(0, 1) for _ in range(n)] for n in (2, 3, 7, 7, 7)]
    vectors = [[x + rng.gauss(0, 0.1) for x in bases[i % 5]] for i in range(200)] + [[1.0], [2.0], [-1.0], bases[2]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(3)
    assert rows(embedding_dedup.near_duplicates(table)) == sorted(brute.vector_groups(list(enumerate(vectors))))


def test_quality_is_learned(spark, sf_medium):
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    scored = quality.score_documents(spark.read.parquet(f"{sf_medium}/documents.parquet"), labels)
    held = [(r.quality, r.predicted) for r in scored.where("held_out").join(labels, "doc_id").collect()]
    assert sum(a == b for a, b in held) >= 0.93 * len(held)


def test_quality_without_examples(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words"), (None, "more")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.predicted for r in quality.score_documents(docs, labels).collect()} == {1: 0, 2: 0, 3: 1, None: 1}


def test_license_notices(spark):
    texts = [None, "", "so: LICENSED under the apache license (version 2.0)!", "the Apache License", "word " * 5000 + licenses.NOTICES["MIT"][1] + " word" * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows(licenses.license_report(docs)) == [(0, 0, ""), (1, 0, ""), (2, 1, "Apache-2.0"), (3, 0, ""), (4, 1, "MIT")]


def test_customary_license_wordings(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by\n# the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    wordings = {
        "This project is licensed under the MIT License - see the LICENSE file": "MIT",
        "Distributed under the MIT License. See LICENSE.txt": "MIT",
        "Released under the Apache License, Version 2.0": "Apache-2.0",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "Apache-2.0,MIT",
        "# License\n\nMIT": "MIT",
        gnu.format("General Public License", 3): "GPL-3.0",
        gnu.format("General Public License", 2): "GPL-2.0",
        gnu.format("Lesser General Public License", 2.1): "LGPL-2.1",
        gnu.format("Affero General Public License", 3): "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Released under the ISC license": "ISC",
        "Use of this source code is governed by terms; it is available under a BSD-style license": "BSD",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Text is available under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "We studied under MIT professors and read the GNU General Public License": "",
        "eine License mit Ausnahme": "",
    }
    docs = spark.createDataFrame(list(enumerate(wordings)), "doc_id long, text string")
    assert [r.licenses for r in licenses.license_report(docs).orderBy("doc_id").collect()] == list(wordings.values())


def test_licenses_that_borrow_from_others(spark):
    grant = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files'
    shared = licenses.NOTICES["MIT"][0]
    texts = [f"{grant} (the Software), {licenses.NOTICES[name][0]} {shared}" for name in ("NCSA", "OFL-1.1", "Unicode-3.0")] + [f"{grant} {shared}"]
    texts.append(texts[0] + " The rest is licensed under the MIT License.")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in licenses.license_report(docs).orderBy("doc_id").collect()] == ["NCSA", "OFL-1.1", "Unicode-3.0", "MIT", "MIT,NCSA"]


def test_notices_equal_a_search_of_every_window():
    """Random mixtures of notices and other words against a comparison of every notice with every window."""
    rng = random.Random(9)
    templates = licenses.Templates(licenses.NOTICES, 0.8)
    for _ in range(60):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(300))]
        for name in rng.sample(sorted(licenses.NOTICES), 2):
            notice = rng.choice(licenses.NOTICES[name]).split()
            cut = rng.choice([0, 0, len(notice) // 12, len(notice) // 2])
            at = rng.randrange(len(words) + 1)
            words[at:at] = notice[cut:]
        text = licenses.shingles(licenses.words_of(" ".join(words)))
        certain, possible = set(), set()
        for name, notices in licenses.NOTICES.items():
            for notice in notices:
                own = np.unique(licenses.shingles(licenses.words_of(notice)))
                size = 1 << (len(own) - 1).bit_length()
                shares = [np.isin(own, text[i : i + size]).mean() for i in range(max(1, len(text) - size + 1))]
                certain |= {name} if max(shares) >= 0.8 else set()
                possible |= {name} if np.isin(own, text).mean() >= 0.8 else set()
        assert certain <= templates.find([text])[0] <= possible


def test_suffixes_of_two_labels(spark):
    hosts = spark.createDataFrame([("a.shop.com.br",), ("x.co.in",), ("www.example.com",), ("co.uk",), ("me.github.io",), ("",), ("com.example",)], "host string")
    found = {r.host: (r.suffix, r.domain) for r in url_filter.with_levels(hosts, ("github.io",)).collect()}
    assert found == {
        "a.shop.com.br": ("com.br", "shop.com.br"), "x.co.in": ("co.in", "x.co.in"), "www.example.com": ("com", "example.com"), "co.uk": ("co.uk", "co.uk"),
        "me.github.io": ("github.io", "me.github.io"), "": ("", ""), "com.example": ("example", "com.example"),
    }


def test_full_license_texts():
    folder = Path("/usr/share/common-licenses")
    files = {"Apache-2.0": "Apache-2.0", "BSD": "BSD", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    found = {name: (folder / name).read_text() for name in files if (folder / name).exists()}
    if not found:
        pytest.skip("no license texts on this machine")
    texts = [licenses.shingles(licenses.words_of(text)) for text in found.values()]
    assert licenses.Templates(licenses.NOTICES, 0.8).find(texts) == [{files[name]} for name in found]


def test_url_rules_and_reputation(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1?x", "http://a.example.net/de/1", "https://example.net", "x://fr.org/fr/", "x://notnet/a", "http://shop.example.com/de/a#b"]
    urls += [f"http://bad.example.com/de/{i}" for i in range(60)] + ["http://bad.example.com/en/1"]
    urls += [f"http://good.example.com/en/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_pages(pages).collect()}
    assert len(found) == len(urls)
    assert found[0] == found[1] == found[2] == ("", "", None, "allow")
    assert found[3] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[4] == ("a.example.net", "/de/1", "net/", "block")
    assert found[5][:3] == ("example.net", "", None)
    assert found[6] == ("fr.org", "/fr/", "org/fr/", "allow")
    assert found[7][2] is None and found[8][2:] == ("example.com/de/", "block")
    assert found[69] == ("bad.example.com", "/en/1", None, "block")
    assert found[70][3] == "allow"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    results = [
        byte_bpe.round_trip(docs, tokenizer("byte_bpe_multi_50k.tiktoken")),
        token_counts.document_lengths(docs, tokenizer("byte_bpe_50k.json")),
        substring_dedup.passage_report(docs),
        simhash_dedup.near_duplicates(docs),
        contamination.contamination_report(docs, spark.createDataFrame([], "item_id long, text string")),
        line_dedup.line_report(docs),
        licenses.license_report(docs),
        quality.score_documents(docs, spark.createDataFrame([], "doc_id long, quality int")),
        embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        url_filter.judge_pages(spark.createDataFrame([], "page_id long, url string")),
    ]
    assert [df.collect() for df in results] == [[]] * len(results)


def test_repeated_ids_null_ids_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    data = [(1, text, "x"), (1, text, "x"), (None, text, None), (None, None, "y"), (2, text + " end", "z")]
    names = ["page", "name", "n_words", "spans", "score", "token_ids", "first", "component_id", "fingerprint", "part"]
    docs = spark.createDataFrame([(*row, *[None] * len(names)) for row in data], "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    benchmark = spark.createDataFrame([(1, "nothing of the kind")], "item_id long, text string")
    assert docs.columns == contamination.drop_contaminated(docs, benchmark).columns
    assert contamination.drop_contaminated(docs, benchmark).count() == 5
    assert line_dedup.drop_shared_lines(docs).count() == 5
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 4 - (int(brute.fingerprint(text) ^ brute.fingerprint(text + " end")).bit_count() <= 2)
    removed = sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.drop_repeats(docs).collect())
    assert removed == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 30)]
    assert byte_bpe.encode(docs, tokenizer("byte_bpe_multi_50k.tiktoken")).where("size(token_ids) > 0").count() == 4


def test_unlike_texts_that_share_an_id_stay(spark):
    # Made-up rows: 2 copies 1, 3 is there three times with two texts, and 4 holds a copy of 1 and a text of its own.
    copied, own, other = "a text that is copied whole", "something else for once", "nothing like it anywhere here"
    table = spark.createDataFrame(
        [(1, copied), (2, copied), (3, own), (3, own), (3, other), (4, copied), (4, "words that only this row has"), (None, copied), (None, copied)],
        "doc_id long, text string",
    )
    kept = simhash_dedup.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, copied), (0, copied), (1, copied), (3, other), (3, own), (4, "words that only this row has")
    ]


def test_a_shared_id_does_not_join_groups(spark):
    # Made-up rows: every text is there twice, always under the same id and once under another one.
    texts = [f"{a} {b} {c}" for a, b, c in zip("abcdefgh", "stuvwxyz", "ijklmnop")]
    table = spark.createDataFrame([(7, t) for t in texts] + [(8 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(map(tuple, simhash_dedup.drop_near_duplicates(table).collect())) == [(7, t) for t in texts]


def test_a_hot_id_does_not_crowd_the_examples(spark):
    # Made-up rows: one good document is stored 3,000 times.
    good, bad = "A well made sentence about rivers, hills and towns.", "xx 99 $$ xx 99 $$ click"
    table = spark.createDataFrame([(1, good)] * 3000 + [(i, good if i % 2 else bad) for i in range(2, 40)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)] * 3000 + [(i, i % 2) for i in range(2, 40)], "doc_id long, quality int")
    model = quality.fit(table, labels)
    scores = {r.text: r.score for r in quality.score(table, model).select("text", "score").distinct().collect()}
    assert scores[good] > scores[bad]
