"""Jobs over whole tables equal plain versions of what they promise, on tables with odd rows."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import duckdb
import pytest
import sentencepiece

from lexistream.llm import language, license_scan, line_dedup, personal_data, piece_codec, quality, sharding


@pytest.fixture(scope="module")
def documents(odd_dir):
    rows = duckdb.sql(f"SELECT doc_id, text, lang FROM '{odd_dir}/documents.parquet'").fetchall()
    return {doc_id: (text, lang) for doc_id, text, lang in rows}


def _by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def _without_repeats(texts):
    sentence = re.compile(r"(?<=[^.!?]{20}[.!?][ \t])(?![ \t]|\Z)|(?<=[^。！？]{8}[。！？])(?![。！？]|\Z)")
    pieces, compared, first = {}, {}, {}
    for key in sorted(texts):
        lines = texts[key].split("\n")
        cut = [(i, p, p.rstrip(" \t") if len(line) > 100 else p) for i, line in enumerate(lines) for p in (sentence.split(line) if len(line) > 100 else [line])]
        pieces[key], compared[key] = [c[:2] for c in cut], [c[2] for c in cut]
        for at in range(len(cut) - 2):
            first.setdefault(tuple(compared[key][at : at + 3]), (key, at))
    out = {}
    for key, parts in pieces.items():
        gone = set()
        for at in range(len(parts) - 2):
            window = tuple(compared[key][at : at + 3])
            if all(not line.strip(" ") for line in window) or first[window] == (key, at):
                continue
            own, start = first[window]
            gone |= set(range(max(at, start + 3) if own == key else at, at + 3))
        kept = [p for i, p in enumerate(parts) if i not in gone]
        out[key] = "".join(("\n" if i and line != kept[i - 1][0] else "") + piece for i, (line, piece) in enumerate(kept)) if gone else texts[key]
    return out


def test_repeated_passages(spark, odd_dir, documents):
    found = _by_id(line_dedup.documents_without_repeats(spark, odd_dir))
    want = _without_repeats({k: text for k, (text, _) in documents.items() if text is not None})
    assert {k: r.text for k, r in found.items()} == {k: want.get(k) for k in documents}
    assert any(r.n_removed for r in found.values())


def test_shards(spark, odd_dir, documents):
    found = _by_id(sharding.sharded_documents(spark, odd_dir))
    assert found.keys() == documents.keys()
    slots = defaultdict(list)
    for key, (text, _) in documents.items():
        row, data = found[key], (text or "").encode()
        assert (row["size"], row.text_crc32, row.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_licence_phrases(spark, odd_dir, documents):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = _by_id(license_scan.document_licenses(spark, odd_dir))
    for key, (text, _) in documents.items():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase]
        starts, labels = [p[0] for p in places], sorted({p[1] for p in places})
        row = found[key]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(labels))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if places else (None, None))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_well_formed_personal_data(spark, odd_dir, documents):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = _by_id(personal_data.personal_data(spark, odd_dir))
    for key, (text, _) in documents.items():
        spans = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, good)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if good(m)]
        named = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        row = found[key]
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(s[2] == kind for s in spans) for kind in kinds]
        assert row.base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(row.spans.split(","))


def test_token_digests(spark, odd_dir, documents):
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for key, row in _by_id(piece_codec.token_digests(spark, odd_dir)).items():
        ids = pieces.encode(documents[key][0] or "", add_eos=True)
        assert tuple(row)[1:4] == (len(ids), digest(" ".join(map(str, ids))), digest(pieces.decode(ids)))


def test_quality_and_language_of_documents_kept_from_training(spark, odd_dir, documents):
    crc = lambda key: zlib.crc32(str(key).encode())
    labels = dict(duckdb.sql(f"SELECT doc_id, quality FROM '{odd_dir}/labels.parquet' WHERE quality IS NOT NULL").fetchall())
    found = _by_id(quality.quality_scores(spark, odd_dir))
    assert found.keys() == documents.keys()
    assert all(r.held_out == (crc(k) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for k, r in found.items())
    right = [found[k].predicted == label for k, label in labels.items() if k in found and found[k].held_out]
    assert sum(right) / len(right) > 0.85

    found = _by_id(language.document_languages(spark, odd_dir))
    assert found.keys() == documents.keys()
    assert all(r.held_out == (crc(k) % 5 == 0) and 0 <= r.score <= 1 for k, r in found.items())
    spoken = {k: lang for k, (text, lang) in documents.items() if lang and re.search(r"[^\W\d_]", text or "")}
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", documents[k][0] or "")) for k, r in found.items())
    right = [found[k].lang_pred == lang for k, lang in spoken.items() if found[k].held_out]
    assert sum(right) / len(right) > 0.95
