"""The whole corpus pipeline on made-up documents with nulls, copies and near copies."""

import os

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Sixty different words that read like prose to the quality rules.
WORDS = [a + b for a in ("mor", "tel", "san", "vik", "dar", "lun") for b in ("ning", "ader", "olit", "eska", "umber", "ine", "oth", "ary", "ent", "isle")]


def _run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_one_of_each_group_is_packed_without_personal_data(spark, scratch):
    good = "The " + " ".join(WORDS) + ". Write to jo.smith@mail.example.com."
    other = "A " + " ".join(reversed(WORDS)) + "."
    texts = [None, "", "too short", "again and again " * 40, good, good, good.replace(" ", "  "), good + " Now.", other]
    packed = _run(spark, f"{scratch}/some", [(i, text, None, None, None) for i, text in enumerate(texts)]).collect()
    assert len({r.doc_id for r in packed}) == len(packed) == 2 and {r.doc_id for r in packed} <= {4, 5, 6, 7, 8} and 8 in {r.doc_id for r in packed}

    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    written = {r.doc_id: library.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist(), skip_special_tokens=False) for r in packed}
    assert written.pop(8) == other
    (text,) = written.values()
    assert "jo.smith" not in text and "@" in text and WORDS[0] in text
    assert _run(spark, f"{scratch}/none", []).count() == 0
