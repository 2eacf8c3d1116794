"""Token ids worked out word by word against the tokenizer itself. All texts are made up for the tests."""

import random

import numpy as np

from quarry.llm.tokens import default_tokenizer, word_ids


def test_ids_equal_those_of_the_whole_text():
    ids = word_ids(default_tokenizer())
    rnd = random.Random(9)
    letters = "aZ9éÉßİıŞÇñΣςБжﬁ́中の'-"
    word = lambda: "".join(rnd.choice(letters) for _ in range(rnd.randrange(1, 5))) + rnd.choice(["", ".", "!?", ")", "..."])
    texts = ["", "GELDİ.", "<|endoftext|>.", *(rnd.choice([" ", "\n", "  "]).join(word() for _ in range(8)) for _ in range(3000))]
    for text in texts:
        assert np.frombuffer(ids.text(text), "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids, text
