"""Every column of registered results, and the corpus pipeline's stages, on a small folder of tables made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from strata.llm import byte_bpe, license_scan, mixing, token_files

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t ", "Under the MIT License, or the apache license", "naïve café – 漢字 🙂\x1c\r\n  end  ", "a b c " * 2000,
         "<|endoftext|> it's 12345", "MIT\nlicense mit-license"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(3 * i + 1, t, ["a", "b", None][i % 3], "en") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {(r.doc_id - 1) // 3: r for r in rows}


def test_encoded_and_decoded_digests(spark, folder):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_ranks().splitlines())}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, r in by_id(byte_bpe.bpe_round_trip(spark, folder)).items():
        text = TEXTS[i] or ""
        ids = own.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_file_places_and_checksums(spark, folder):
    library, start = token_files.Tokenizer.from_str(token_files.read_tokenizer()), 0
    library.encode_special_tokens = True
    for i, r in sorted(by_id(token_files.token_file_index(spark, folder)).items()):
        ids = [*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_license_columns(spark, folder):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for i, r in by_id(license_scan.license_labels(spark, folder)).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[i] or ""))
        at = sorted((k, label) for name, label in phrases.items() for k in range(len(words))
                    if words[k:k + len(name.split())] == name.split())
        base = sorted({label for _, label in at})
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), ",".join(base))
        assert (r.first_word, r.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert set(base) <= set(r.labels.split(",")) and r.score == (1.0 if at else 0.0)


def test_mix_columns(spark, folder):
    size = [len(WORDS.findall(t or "")) for t in TEXTS]
    for i, r in by_id(mixing.source_mix(spark, folder)).items():
        assert (r.size, r.source_size) == (size[i], sum(size[i % 3::3]))
        assert 0 <= r.taken <= 2 * r.size and r.taken % max(r.size, 1) == 0 and r.target <= 2 * r.source_size


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    rng = np.random.default_rng(5)
    names = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "sar") for b in ("den", "fol", "ga", "hem", "ip", "or")]
    texts = [" ".join(rng.choice(names, 80)) for _ in range(60)]
    texts[20:30] = [re.sub(r"((?:\w+ ){7}\w+)", r"\1 scum", t) for t in texts[20:30]]  # toxic
    texts[30:33] = [texts[0]] * 3  # copies
    texts += [None, "", "too short", "same words " * 60]
    docs = spark.createDataFrame([(i, t, "s", "en", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, lang string, place int")
    labels = spark.createDataFrame([(i, 1, int(20 <= i < 30)) for i in range(60)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    clean, left = {i for i in range(60) if not 20 <= i < 33}, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        after = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "tokens" or after.columns == docs.columns
        docs, left[name] = after, sorted(r.doc_id for r in after.select("doc_id").collect())
    assert left["quality"] == [*range(60)]
    assert left["toxicity"] == [i for i in range(60) if not 20 <= i < 30]
    assert left["near_duplicates"] == sorted(clean)
    assert set(left["mixing"]) == clean and len(left["mixing"]) in range(68, 73) and left["tokens"] == left["mixing"]
    empty = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
