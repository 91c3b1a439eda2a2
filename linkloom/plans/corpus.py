"""Corpus pipeline stages, from raw articles to labelled tokens."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from linkloom.edition import Edition
from linkloom.functions.markup import basic_grammar
from linkloom.functions.sentences import SentenceRules
from linkloom.operators import annotation, matching, names
from linkloom.operators import articles as article_operators
from linkloom.operators import sentences as sentence_operators
from linkloom.operators.articles import Grammar
from linkloom.operators.joins import skew_join
from linkloom.plans.knowledge import KnowledgeBase
from linkloom.storage.scratch import materialize


@dataclass
class CorpusPlan:
    """Exposes each stage of the corpus pipeline as a DataFrame.

    All stages before ``stored`` are lazy. Downstream stages read ``stored`` twice, so accessing any
    of them converts the articles once and materializes the result with ``store``.
    """

    articles: DataFrame
    knowledge: KnowledgeBase
    edition: Edition
    filter_pages: bool = True
    grammar: Grammar = basic_grammar
    sentence_rules: type[SentenceRules] = SentenceRules
    tag_repeats: bool = False
    store: Callable[[DataFrame], DataFrame] = materialize

    @cached_property
    def rules(self) -> SentenceRules:
        return self.sentence_rules(self.knowledge.classes)

    @cached_property
    def content(self) -> DataFrame:
        """``(iri, title, body)``: the articles to convert. The page filter is applied before conversion."""
        content = article_operators.filter_content_articles(self.articles, self.edition)
        if self.filter_pages:
            return skew_join(content, self.knowledge.selected_pages, "iri", "left_semi")
        return content

    @cached_property
    def plain(self) -> DataFrame:
        """``(iri, text)``: plain text with link markers."""
        return article_operators.convert_to_plain_text(
            self.content, self.edition, self.grammar
        )

    @cached_property
    def cut(self) -> DataFrame:
        """``(iri, gaps, links)``: the plain texts split at their links."""
        return article_operators.split_at_links(self.plain)

    @cached_property
    def links(self) -> DataFrame:
        """``(iri, link_no, form, instance)``: one row per link."""
        return article_operators.explode_article_links(self.cut)

    @cached_property
    def typed_links(self) -> DataFrame:
        """Links to entities, each with its target's resolved class in ``cls``."""
        return annotation.with_classes(self.links, self.knowledge.winners)

    @cached_property
    def gazetteer(self) -> DataFrame:
        """``(name, iri, cls)``: the surface forms of linked entities, with one row per class assertion."""
        return names.gazetteer(self.links, self.knowledge.instance_classes)

    @cached_property
    def entity_names(self) -> DataFrame:
        """The gazetteer with one row per name and entity, using the entity's resolved class."""
        return names.gazetteer(self.links, self.knowledge.winners)

    @cached_property
    def stored(self) -> DataFrame:
        """``(iri, gaps, links, article_id)``: the split texts, materialized."""
        return self.store(article_operators.with_article_id(self.cut))

    @cached_property
    def typed(self) -> DataFrame:
        """``(iri, text)`` with entity links formatted as ``<[form|Class]>``."""
        articles = self.stored
        resolved_classes = self.knowledge.winners
        if self.tag_repeats:
            articles = materialize(
                matching.annotate_unlinked_mentions(
                    articles, resolved_classes, self.knowledge.classes
                )
            )
        return annotation.annotate(articles, resolved_classes).drop("article_id")

    @cached_property
    def tagged(self) -> DataFrame:
        """``(iri, text)`` with entity links formatted as ``{token_CLASS token_CLASS}``."""
        return sentence_operators.tag_articles(self.typed, self.rules)

    @cached_property
    def sentences(self) -> DataFrame:
        """``(iri, sentence_no, sentence, tagged)``: one row per sentence."""
        return sentence_operators.split_into_sentences(self.tagged, self.rules)

    @cached_property
    def tagged_sentences(self) -> DataFrame:
        """``(iri, sentence_no, sentence)``: the sentences that contain an entity."""
        return sentence_operators.tagged_sentences(self.tagged, self.rules)

    @cached_property
    def last_sentences(self) -> DataFrame:
        """``(iri, sentence)``: each article's last sentence that contains an entity, or an empty string."""
        return sentence_operators.last_sentences(self.tagged, self.rules)

    @cached_property
    def labelled_sentences(self) -> DataFrame:
        """``(iri, sentence_no, tokens)``: the tagged sentences as arrays of labelled tokens."""
        return sentence_operators.label_sentences(
            self.tagged_sentences, self.knowledge.classes
        )
