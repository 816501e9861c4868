"""Python workers hold one batch of texts at a time."""

import weakref

import pyarrow as pa
import pytest

from keyloom.llm import personal_data


@pytest.mark.parametrize("find", [personal_data._mentions, personal_data._places])
def test_a_batch_is_gone_when_the_next_one_is_read(find):
    read = []

    def batch(size):
        texts = pa.array(["red cat", None, "call 12345 now"] * size)
        read.append(weakref.ref(texts))
        return texts

    def batches():
        for size in (400, 0, 1):
            assert not any(r() for r in read)
            yield batch(size)

    sizes = [len(found) for found in find(batches())]
    assert sum(sizes) == 1203 and max(sizes) <= 500
