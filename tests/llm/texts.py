"""Made-up texts for the tests of the text operators."""

# Made up for the tests: pronounceable filler, so that texts differ but look alike.
SYLLABLES = "an be cor de el fi go ha in ju ka lo mi no or pa qui ra se to un ve wo xi ya zu".split()


def prose(seed: int, words: int) -> str:
    """Words that depend on nothing but the seed."""
    state, out = seed * 2654435761 + 12345, []
    for _ in range(words):
        word = ""
        for _ in range(2 + state % 3):
            state = (state * 6364136223846793005 + 1442695040888963407) % 2**64
            word += SYLLABLES[(state >> 33) % len(SYLLABLES)]
        out.append(word)
    return " ".join(out)
