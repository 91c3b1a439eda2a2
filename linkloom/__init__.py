"""Build, maintain and evaluate named-entity corpora from a linked encyclopedia and its knowledge base."""
