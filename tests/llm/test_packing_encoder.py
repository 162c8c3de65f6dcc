"""Texts are encoded word by word, and token ids reach Spark as Arrow arrays."""

import os

from tokenizers import Tokenizer

from fieldpulse.llm import packing


def test_ids_equal_the_tokenizer_while_the_word_table_is_emptied(spark):
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encode = packing.Encoder(folder, most_words=3)
    for text in ["", "a", " a", "a ", "a  b", "a\nb c", "one two three four five", "é 12 it's", "five four one", "a <|endoftext|> b"]:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_rows_are_packed_without_a_detour_over_pandas(spark, capsys):
    rows = [(i, {"n": i} if i % 2 else None, "some words " * i) for i in range(9)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, extra map<string,int>, text string"), batch_tokens=20)
    packed.explain()
    assert "MapInArrow" in capsys.readouterr().out
    assert {r.doc_id: r.extra for r in packed.collect()} == {i: extra for i, extra, _ in rows}
