"""A hierarchical Pitman-Yor language model, trained and applied on grid-partitioned bigrams.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Each table adds a customer to the parent restaurant shared by all contexts,
which backs off to a uniform distribution over the vocabulary plus one unknown word. No words or
bigrams are pruned.
"""

from railboard.llm.language_model.model import LanguageModel, Sampling

__all__ = ["LanguageModel", "Sampling"]
