"""Archives and token files: exact round trips, also from damaged bytes."""

import gzip
import hashlib
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from marigold.llm import huffman, token_files, warc


def test_archived_pages_come_back(spark, scratch):
    # Made-up payloads, one longer than a gzip member may be.
    html = ["a" * 200, "a" * 200, "short", "short", None, "", "<p>WARC/1.1\r\n\r\n</p>" * 20, os.urandom(10).hex() * (1 << 20)]
    rows = [(i, None if i == 2 else f"http://x/{i}", h) for i, h in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r["page_id"]: r for r in warc.archive_pages(spark, scratch).collect()}
    assert [got[i]["payload_bytes"] for i in range(len(html))] == [len(h or "") for h in html]
    assert [got[i]["refers_to"] for i in range(len(html))] == [None, 0, *[None] * 6]
    assert got[1]["record_type"] == "revisit" and got[1]["payload_digest"] == got[0]["payload_digest"]


def test_salvage_skips_only_damaged_records():
    # Deliberately corrupted archive.
    records = [warc.record_bytes("response", f"urn:r:{i}", "u", "", 3, "", b"abc").replace(b"sha256:", b"x:") for i in range(5)]
    members = [warc.gzip_members(r) + b"\0" for r in records]
    broken = members[1][:20] + b"####" + members[1][24:]
    data = members[0] + broken + members[2] + b"junk" + records[3] + members[4][:-9]
    found = list(warc.salvage(data))
    assert [h.get("warc-record-id") for *_, h, _ in found] == ["<urn:r:0>", None, "<urn:r:2>", None, "<urn:r:3>", None]
    ends = [0, *[end for _, end, *_ in found]]
    assert [start for start, *_ in found] == ends[:-1] and ends[-1] == len(data)


def test_salvage_inside_members():
    # Deliberately corrupted archives of five records, gzipped as a whole.
    records = [warc.record_bytes("response", f"urn:r:{i}", "u", hashlib.sha256(b"abc%d" % i).hexdigest(), 4, "", b"abc%d" % i) for i in range(5)]

    def ids(data):
        return [h.get("warc-record-id", problem) for *_, problem, h, _ in warc.salvage(data)]

    plain = b"".join(records)
    assert ids(gzip.compress(plain)) == [f"<urn:r:{i}>" for i in range(5)]
    wrong = gzip.compress(plain.replace(b"abc2", b"abcX"))
    assert ids(wrong) == ["<urn:r:0>", "<urn:r:1>", "payload digest differs", "<urn:r:3>", "<urn:r:4>"]
    too_long = gzip.compress(plain.replace(b"Content-Length: 82", b"Content-Length: 99999", 1))
    assert ids(too_long + gzip.compress(records[0])) == ["record cut short", *[f"<urn:r:{i}>" for i in (1, 2, 3, 4, 0)]]
    cut = ids(gzip.compress(plain, 0)[: -len(records[4])] + gzip.compress(records[0]))
    assert cut == [*(f"<urn:r:{i}>" for i in range(4)), cut[4], "<urn:r:0>"] and "urn" not in cut[4]


def test_codes_fit_and_decode():
    rng = np.random.default_rng(1)
    for sizes, symbols in (([], 3), ([0, 1, 0], 3), ([511, 512, 513, 0, 2000], 900)):
        sizes = np.array(sizes, dtype=np.int64)
        ids = np.minimum(rng.zipf(1.2, int(sizes.sum())), symbols) - 1
        lengths = huffman.code_lengths(np.bincount(ids, minlength=symbols), max_bits=12)
        assert lengths.max() <= 12
        streams, offsets = huffman.encode(ids, sizes, huffman.canonical_codes(lengths), lengths)
        assert (huffman.decode(streams, offsets, sizes, huffman.decoding_table(lengths)) == ids).all()


def test_token_files_hold_the_tokenizers_ids(spark, data_dir, texts):
    tokenizer = Tokenizer.from_str(token_files.tokenizer_model())
    got = {r["doc_id"]: r for r in token_files.token_file_contents(spark, data_dir).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(got[i * 3]) == (i * 3, start, len(ids), crc)
        start += len(ids)


def test_words_keep_their_punctuation():
    encoder = token_files.WordEncoder(token_files.tokenizer_model())
    # Made-up texts: adjacent signs, and combining marks before a stop.
    plain = ['He said (to foo). "yes", a%. b', "\u0939\u093f\u0928\u094d\u0926\u0940. cafe\u0301, x\u0332.", "\u0130. foo.\t). 'll., <|endoftext|>.,"]
    want = [np.array(e.ids, encoder.dtype).tobytes() for e in encoder.tokenizer.encode_batch(plain, add_special_tokens=False)]
    assert encoder.by_word and encoder(plain) == want


def test_tokenizers_that_keep_spaces_encode_whole_texts(texts):
    encoder = token_files.WordEncoder(token_files.tokenizer_model(name="byte_bpe_50k.json"))
    plain = [t or "" for t in texts]
    want = [np.array(e.ids, encoder.dtype).tobytes() for e in encoder.tokenizer.encode_batch(plain, add_special_tokens=False)]
    assert not encoder.by_word and encoder(plain) == want
