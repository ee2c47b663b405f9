"""The built-in answerer on questions whose answers are known."""

import pytest

from agora.operators.inference import PROMPT_TEMPLATE, ExtractiveAnswerer

# Made up for the test.
CONTEXT = ("The club was founded in the north of the city. The cinema was built by Ida Holm. "
           "The owner of the old mill was a baker.\n\nThe film was shown in the park in June! "
           "Was the park open to all? It was.")


@pytest.mark.parametrize("question, answer", [
    ("Who was the builder, was it Holm?", "The cinema was built by Ida Holm."),
    ("In the summer, was the mill in use?", "The owner of the old mill was a baker."),
    ("What was the film that was shown in the city in June?", "The film was shown in the park in June!"),
    ("Where was the club founded?", "The club was founded in the north of the city."),
    ("Zeppelins?", ""),
    ("", ""),
])
def test_rare_words_decide(question, answer):
    assert ExtractiveAnswerer()([PROMPT_TEMPLATE.format(context=CONTEXT, question=question)]) == [answer]


def test_equal_sentences_give_the_first_and_no_context_gives_none():
    prompts = [PROMPT_TEMPLATE.format(context=c, question="red fox") for c in ("A red hen. A red dog.", "")]
    assert ExtractiveAnswerer()(prompts) == ["A red hen.", ""]
