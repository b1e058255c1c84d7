from __future__ import annotations

import base64
import hashlib
import os
import struct

import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martcraft.llm import chat, language_model, sentencepiece_codec, token_counts, warc
from tests.llm import corpus

TEXTS = [*corpus.odd_texts(), "it's  12 o'clock\n\n <|endoftext|> ok", "    indented\r\n\tcode();\r\n" + " " * 45 + "x", "naïve façade — “quoted”…"]


def test_piece_ids_equal_the_library_and_decode_exactly(spark):
    model = sentencepiece_codec.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = sentencepiece_codec.decode(sentencepiece_codec.encode(corpus.documents(spark, TEXTS), model), model).collect()
    for r in rows:
        assert r.decoded == (r.text or "")
        if "▁" not in (r.text or ""):
            assert r.token_ids == library.encode(r.text or "")
    assert sentencepiece_codec.encode(corpus.empty(spark), model).count() == 0


def test_token_counts_equal_the_tokenizer(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = Tokenizer.from_file(file)
    for table in (0, 1000):
        rows = token_counts.token_counts(corpus.documents(spark, TEXTS), file, table_size=table).collect()
        assert [(r.n_bytes, r.n_tokens) for r in rows] == [
            (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for t in TEXTS]
    assert token_counts.token_counts(corpus.empty(spark), file).count() == 0


def test_conversations_are_restored_from_their_windows(spark):
    # Made-up chat turns, some with control strings of chat templates.
    turns = [(1, 0, "system", "Be kind <\\/s>"), *((1, i, ("user", "assistant")[i % 2 == 0], f"</s>[INST]{i} " + "word " * (i * 7 % 40)) for i in range(1, 60)),
             (2, None, None, None), (2, 0, "user", "<|x|> <\\\\|"), (2, 0, "user", "<|x|> <\\\\|"), (3, 5, "assistant", "y" * 5000), (None, 1, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    windows = chat.format_windows(table, new_tokens=60, history_tokens=25)
    rows = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    for conv in (1, 2, 3, None):
        own = sorted(((t, r or "", x or "") for c, t, r, x in turns if c == conv), key=lambda x: (x[0] is not None, x))
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert rows[conv].n_turns == len(own)
        assert rows[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    for w in windows.where("conv_id = 1").collect():
        assert w.formatted.startswith("<|system|>Be kind") and w.formatted.count("</s>") == len(w.spans)
        new = [s for s in w.spans if not s.repeated]
        assert len(new) == 1 or sum(-(-s.text_length // 4) for s in new) <= 60 + len(new)
    assert chat.read_windows(chat.format_windows(table.limit(0))).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.test/{i}\r\nx", "<p>" + "text " * (i % 50) + "</p>") for i in range(300)] + [(900, None, None), (901, "u", ""), (902, "u", "é\x00\r\n\r\n")]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3), folder, archive_bytes=2_000)
    assert len(list((tmp_path / "archives").glob("part-*"))) > 3
    rows = {int(r.record_id): r for r in warc.read_archives(spark, folder).collect()}
    assert len(rows) == len(pages)
    newest = {h or "": i for i, _, h in pages}
    for i, _, html in pages:
        body, r = (html or "").encode(), rows[i]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        first = newest[html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if i == first else ("revisit", str(first)))
        assert r.payload == (body if i == first else None)


def test_archives_with_a_compressed_dictionary_or_none_are_read(spark, tmp_path):
    bodies = [f"<p>page {i} of a small made-up site</p>".encode() * 3 for i in range(200)]
    records = [warc._record(i, "u", b, base64.b32encode(hashlib.sha1(b).digest()).decode(), i, "2024-05-01T00:00:00Z") for i, b in enumerate(bodies)]
    trained = zstandard.train_dictionary(2_000, records)
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    for name, opening, packer in (("compressed", struct.pack("<II", 0x184D2A5D, len(packed)) + packed, zstandard.ZstdCompressor(dict_data=trained)),
                                  ("none", b"", zstandard.ZstdCompressor())):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc.zst").write_bytes(opening + b"".join(map(packer.compress, records)))
        rows = warc.read_archives(spark, str(tmp_path / name)).collect()
        assert sorted((int(r.record_id), bytes(r.payload)) for r in rows) == list(enumerate(bodies))


def test_damaged_archives_are_refused():
    record = warc._record(1, "u", b"body", base64.b32encode(hashlib.sha1(b"body").digest()).decode(), 1, "2024-05-01T00:00:00Z")
    assert b"\r\nWARC-Date: 2024-05-01T00:00:00Z\r\n" in record
    assert warc._parsed(record)[0] == "1"
    for damaged in (record[:-1], record.replace(b"body", b"bodi"), record.replace(b"WARC/1.1", b"X")):
        with pytest.raises(ValueError):
            warc._parsed(damaged)


def test_base_scores_match_and_classes_predict_held_out_text_better(spark):
    import math
    import random
    from collections import Counter

    rng = random.Random(3)
    nouns, verbs = [f"n{i}" for i in range(30)], [f"v{i}" for i in range(30)]
    texts = [" ".join(rng.choice(nouns if i % 2 else verbs) for i in range(60)) for _ in range(120)] + corpus.odd_texts()[:-1] + ["unseen words only"]
    rows = language_model.score(corpus.documents(spark, texts), F.col("doc_id") % 4 == 0).collect()
    counts = Counter(t for i, x in enumerate(texts) if i % 4 for t in language_model.tokens(x))
    total = sum(counts.values())
    for r in rows:
        own = language_model.tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own))
    held_out = [r for r in rows if r.held_out and r.doc_id < 120]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 100
    assert language_model.score(corpus.empty(spark), F.col("doc_id") % 4 == 0).count() == 0


def test_words_outside_the_exchange_get_classes_of_their_own(spark):
    import random

    rng = random.Random(4)
    nouns, verbs = [f"n{i}" for i in range(60)], [f"v{i}" for i in range(60)]
    weights = [1 / (i + 5) for i in range(60)]
    texts = [" ".join(rng.choices(nouns if i % 2 else verbs, weights)[0] for i in range(60)) for _ in range(150)]
    docs, held_out = corpus.documents(spark, [*texts, "n1 rare1 rare2 v1"]), F.col("doc_id") % 4 == 0
    own = {w: c for w, (c, _) in language_model.train(docs, clustered=21, classes=4).common.items()}
    assert len(own) == 123 and not {own[w] for w in nouns} & {own[w] for w in verbs}
    assert own["rare1"] == own["rare2"] == 3 and 3 not in {own[w] for w in nouns + verbs}
    # Words whose classes are joined count as those that every task knows.
    few, all_known = ({r.doc_id: r.score for r in language_model.score(docs, held_out, 21, n).collect()} for n in (30, 1000))
    assert few == pytest.approx(all_known)


def test_numbered_tokens_are_those_of_each_text(monkeypatch):
    import pyarrow as pa

    texts = [*corpus.odd_texts(), "  Ends with blanks \r\n", "a\x1cb\x85c\xa0d ÉE\x00", "a  b"]
    expected = [language_model.tokens(t) for t in texts]
    for size in (1, 40, language_model._SPLIT):
        monkeypatch.setattr(language_model, "_SPLIT", size)
        for kind in (pa.string(), pa.large_string()):
            codes, words, ends = language_model.numbered_tokens(pa.array(["left out", *texts], kind).slice(1))
            found = words.take(pa.array(codes)).to_pylist()
            assert [found[a:b] for a, b in zip([0, *ends], ends)] == expected
            assert len(set(words.to_pylist())) == len(words)


def test_numbering_tokens_takes_less_time_than_a_loop_over_them():
    import random
    import time
    from collections import Counter

    import pyarrow as pa

    rng = random.Random(6)
    words = [f"Word{i}" for i in range(50_000)]
    texts = [" ".join(rng.choices(words, k=500)) for _ in range(2_000)]

    def seconds(count):
        began = time.process_time()
        count()
        return time.process_time() - began

    column = pa.array(texts)
    loop = min(seconds(lambda: Counter(t for x in column.to_pylist() for t in language_model.tokens(x))) for _ in range(3))
    assert min(seconds(lambda: language_model.numbered_tokens(column)) for _ in range(3)) < 0.7 * loop


def test_texts_are_scored_when_all_are_held_out_of_training(spark):
    rows = language_model.score(corpus.documents(spark, ["a b", " ", None]), F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (1, 0, 0), (3, 0, 0)]
