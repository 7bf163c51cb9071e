"""Hand-derived goldens for the gate and the phrase merge, on rows built here.

The test lexicon below is made up for the test, with UniDic-style tags; it is
not output of any real analyzer.
"""

import pytest
from pyspark.sql import functions as F

from lexistream.functions.text import has_japanese, normalize_text
from lexistream.operators.gate import gate_sentences
from lexistream.operators.morphology import LexiconTokenizer, merge_inflections

LEXICON = [
    ("私", "私", "ワタシ", "代名詞", "*", "*"),
    ("猫", "猫", "ネコ", "名詞", "*", "*"),
    ("本", "本", "ホン", "名詞", "*", "*"),
    ("学生", "学生", "ガクセイ", "名詞", "*", "*"),
    ("たち", "達", "タチ", "接尾辞", "*", "*"),
    ("さ", "さ", "サ", "接尾辞", "*", "*"),
    ("は", "は", "ハ", "助詞", "*", "*"),
    ("が", "が", "ガ", "助詞", "*", "*"),
    ("を", "を", "ヲ", "助詞", "*", "*"),
    ("て", "て", "テ", "助詞", "*", "*"),
    ("で", "て", "デ", "助詞", "*", "*"),
    ("ば", "ば", "バ", "助詞", "*", "*"),
    ("食べ", "食べる", "タベ", "動詞", "下一段-バ行", "連用形-一般"),
    ("食べれ", "食べる", "タベレ", "動詞", "下一段-バ行", "仮定形-一般"),
    ("読ん", "読む", "ヨン", "動詞", "五段-マ行", "連用形-撥音便"),
    ("いる", "居る", "イル", "動詞", "上一段-ア行", "終止形-一般"),
    ("高", "高い", "タカ", "形容詞", "形容詞", "語幹-一般"),
    ("静か", "静か", "シズカ", "形状詞", "*", "*"),
    ("られ", "られる", "ラレ", "助動詞", "助動詞-レル", "未然形-一般"),
    ("させ", "させる", "サセ", "助動詞", "下一段-サ行", "未然形-一般"),
    ("なかっ", "ない", "ナカッ", "助動詞", "助動詞-ナイ", "連用形-促音便"),
    ("た", "た", "タ", "助動詞", "助動詞-タ", "終止形-一般"),
    ("たい", "たい", "タイ", "助動詞", "助動詞-タイ", "終止形-一般"),
    ("だ", "だ", "ダ", "助動詞", "助動詞-ダ", "終止形-一般"),
    ("まし", "ます", "マシ", "助動詞", "助動詞-マス", "連用形-一般"),
    ("ませ", "ます", "マセ", "助動詞", "助動詞-マス", "未然形-一般"),
    ("ん", "ず", "ン", "助動詞", "助動詞-ヌ", "終止形-撥音便"),
    ("でし", "です", "デシ", "助動詞", "助動詞-デス", "連用形-一般"),
    ("。", "。", "*", "補助記号", "*", "*"),
]

# (morphemes, atoms, reading, cform, conjugation) of the first verb or adjective atom.
SENTENCES = [
    ("猫/が/食べ/られ/なかっ/た/。", "猫/が/食べられなかった/。", "タベラレナカッタ", "終止形-一般", "potential/passive · negative · past"),
    ("本/を/読ん/で/いる", "本/を/読んで/いる", "ヨンデ", "連用形-撥音便", "te-form"),
    ("私/は/食べ/まし/た", "私/は/食べました", "タベマシタ", "終止形-一般", "past"),
    ("食べ/ませ/ん/でし/た", "食べませんでした", "タベマセンデシタ", "終止形-一般", "polite · negative · past"),
    ("静か/だ", "静かだ", "シズカダ", "終止形-一般", "past"),
    ("学生/たち/だ", "学生/たち/だ", None, None, None),
    ("食べれ/ば", "食べれ/ば", "タベレ", "仮定形-一般", ""),
    ("高/さ", "高さ", "タカサ", "語幹-一般", ""),
    ("食べ/させ/られ/たい", "食べさせられたい", "タベサセラレタイ", "終止形-一般", "causative · potential/passive · desiderative"),
    ("食べ/て/て", "食べてて", "タベテテ", "連用形-一般", "te-form"),
    ("た/食べ", "た/食べ", "タベ", "連用形-一般", ""),
    ("猫/X", "猫/X", None, None, None),
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    lex = spark.createDataFrame(LEXICON, "surface string, lemma string, kana string, pos1 string, ctype string, cform string")
    return LexiconTokenizer(lex)


@pytest.fixture(scope="module")
def analyzed(spark, tokenizer):
    texts = spark.createDataFrame([(i, m.replace("/", "")) for i, (m, *_rest) in enumerate(SENTENCES)], "n int, text string")
    morphs = tokenizer.morphemes(F.col("text"))
    out = texts.select("n", morphs.alias("m")).select("n", "m", merge_inflections(F.col("m")).alias("a"))
    return {r["n"]: r for r in out.collect()}


@pytest.mark.parametrize("n", range(len(SENTENCES)))
def test_sentence_golden(analyzed, n):
    morphemes, atoms, reading, cform, conjugation = SENTENCES[n]
    row = analyzed[n]
    assert "/".join(m["surface"] for m in row["m"]) == morphemes
    assert "/".join(a["surface"] for a in row["a"]) == atoms
    heads = [a for a in row["a"] if a["pos"] in ("動詞", "形容詞", "形状詞")]
    if reading is None:
        assert not heads
    else:
        assert (heads[0]["reading"], heads[0]["cform"], heads[0]["conjugation"]) == (reading, cform, conjugation)


def test_unknown_character_has_empty_features(analyzed):
    x = analyzed[11]["a"][1]
    assert (x["surface"], x["lemma"], x["reading"], x["pos"], x["cform"], x["conjugation"]) == ("X", "X", "", "", "", "")


def test_null_and_empty_text_give_empty_lists(spark, tokenizer):
    df = spark.createDataFrame([(None,), ("",), ("   ",)], "text string")
    rows = df.select(merge_inflections(tokenizer.morphemes(F.col("text"))).alias("a")).collect()
    assert [r["a"] for r in rows] == [[], [], []]


# (text, stored text, outcome) of the gate; texts are JSON-style literals made up for the test.
GATE_CASES = [
    ("猫が食べられなかった。", "猫が食べられなかった。", "accepted"),
    ("  猫\t\nが  いる\u007f ", "猫 が いる", "accepted"),
    ("hello   world", "hello world", "rejected"),
    (None, None, "dropped"),
    ("", None, "dropped"),
    (" \t\n", None, "dropped"),
    ("　", "　", "accepted"),
    ("hello。", "hello。", "accepted"),
    ("你好", "你好", "accepted"),
    ("ｶﾀｶﾅ", "ｶﾀｶﾅ", "rejected"),
    ("𠮷", "𠮷", "rejected"),
    ("안녕", "안녕", "rejected"),
    (" ", " ", "rejected"),
]


def test_gate_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(GATE_CASES)], "n int, text string")
    gated = {r["n"]: r for r in gate_sentences(df).collect()}
    for i, (_, stored, outcome) in enumerate(GATE_CASES):
        if outcome == "dropped":
            assert i not in gated
        else:
            assert gated[i]["text"] == stored
            assert gated[i]["status"] == outcome
            assert gated[i]["reason"] == (None if outcome == "accepted" else "no_japanese")


def test_normalize_is_idempotent_and_script_test_is_raw(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in GATE_CASES if t is not None], "text string")
    once = df.select(normalize_text(F.col("text")).alias("a"))
    twice = once.select(F.col("a"), normalize_text(F.col("a")).alias("b"))
    assert all(r["a"] == r["b"] for r in twice.collect())
    flags = df.select("text", has_japanese(F.col("text")).alias("j")).collect()
    assert {r["text"]: r["j"] for r in flags}["　"] is True
