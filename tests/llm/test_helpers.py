import pickle
import subprocess
import sys

import numpy as np
from hypothesis import given, settings, strategies

from cohortlake.llm.arrays import Groups
from cohortlake.llm.shipping import _PickledWithCode
from cohortlake.llm.words import Words

EXTREME_INTEGERS = strategies.sampled_from([-(2**63), 2**63 - 1, 2**62, 2**62 + 1])
TEXTS = strategies.lists(
    strategies.binary(max_size=90) | strategies.sampled_from([b"a", b"a\0 a"])
)


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.integers(-5, 5) | EXTREME_INTEGERS),
    strategies.booleans(),
)
def test_groups_match_numpy_unique(numbers, signed):
    values = np.array(numbers, np.int64).view(np.int64 if signed else np.uint64)
    groups, (keys, inverse) = Groups(values), np.unique(values, return_inverse=True)
    assert groups.keys.tolist() == keys.tolist() == values[groups.sample].tolist()
    assert groups.of.tolist() == inverse.tolist()


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_bytes_split_and_hash_without_collisions(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert [words.passage(n, 1) for n in range(len(words))] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_object_pickled_with_code_loads_without_package_installed():
    program = "import pickle, sys; sys.modules['cohortlake'] = None; "
    program += "print(len(pickle.load(sys.stdin.buffer).hashes))"
    payload = pickle.dumps(_PickledWithCode(Words([b"two words"])))
    assert (
        subprocess.check_output([sys.executable, "-c", program], input=payload).strip()
        == b"2"
    )
