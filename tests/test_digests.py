"""Digests of many texts at once, and the codes by which trees are walked."""

import hashlib

import numpy as np
import pytest

from lateflow.functions.codes import value_codes
from lateflow.functions.digests import md5_leads, text_words


@pytest.mark.parametrize("length", [0, 1, 4, 20, 51, 52, 55, 56, 63, 64, 130])
def test_digests_equal_hashlib(length):
    texts = [bytes((7 * i + 13 * k) % 251 for k in range(length)) for i in range(40)]
    for suffix in (b":1", b":12", b":300"):
        wanted = [int(hashlib.md5(text + suffix).hexdigest()[:8], 16) for text in texts]
        assert md5_leads(text_words(texts), length, suffix).tolist() == wanted


def test_codes_keep_the_side_of_every_bound():
    bounds = [np.array([-1.0, 0.0, 2.5]), np.array([])]
    x = np.array([[-2.0, 1.0], [-1.0, 1.0], [0.5, 1.0], [2.5, 1.0], [9.0, 1.0], [np.nan, 1.0]])
    codes = value_codes(x, bounds)
    for k, bound in enumerate(bounds[0]):
        assert ((codes[0] > k) == (x[:, 0] > bound)).all()
    assert not codes[1].any()
