"""A fully distributed hierarchical Pitman-Yor bigram model (Teh, 2006).

In the Chinese restaurant process representation, each context word is a restaurant whose dishes
are the words that follow it. Each table adds a customer to the root restaurant, the parent of all
contexts. The root's base distribution is uniform over the vocabulary plus one unknown token.
"""
