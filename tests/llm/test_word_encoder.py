import os

import numpy as np
import pytest

from quoteflow.llm.packing import WordEncoder


@pytest.mark.parametrize("text", ["İ̧stanbul BIG", "İstanbul", "ΟΔΟΣ Σ", "Plain  Text", "<|endoftext|> A", ""])
def test_remembered_words_give_the_tokenizers_ids(text):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = f"{folder}/word_bpe_49k.json"
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WordEncoder(path).encode(text), "<u4").tolist() == want
