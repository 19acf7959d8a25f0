from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

from shoptrail.llm import shards
from shoptrail.llm.arrays import to_contiguous_array
from shoptrail.llm.texts import TextBuffer
from tests.llm import plain
from tests.llm.corpus import make_df


@pytest.mark.parametrize("max_fan_out", [3, 4096])
def test_each_shard_receives_global_word_counts(spark, monkeypatch, rows, max_fan_out):
    def extract_features(texts):
        word_hashes = TextBuffer(to_contiguous_array(texts)).word_hashes
        return SimpleNamespace(keys=word_hashes.values, words=word_hashes)

    def attach_counts(shard, features, counts):
        return pa.table(
            {
                "text": shard["text"],
                "counts": features.words._replace(values=counts.astype(int)).to_lists(),
            }
        )

    monkeypatch.setattr(shards, "MAX_FAN_OUT", max_fan_out)
    sharded_docs = shards.shard_documents(make_df(spark, rows), shard_bytes=10_000)
    actual = shards.map_with_counts(
        sharded_docs, extract_features, attach_counts, "text string, counts array<long>"
    ).collect()
    global_counts = Counter(word for _, text in rows for word in plain.words(text))
    assert sharded_docs.number > 18 and len(actual) == len(rows)
    assert all(
        counts == [global_counts[word] for word in plain.words(text)]
        for text, counts in actual
    )
