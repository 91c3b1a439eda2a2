"""The main batch job, which builds a corpus of tagged sentences from an edition's articles and triple files."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.edition import ENTITY_CLASSES, sort_by_precedence
from linkloom.functions.full_markup import full_grammar
from linkloom.functions.markup import basic_grammar
from linkloom.functions.sentences import SentenceRules
from linkloom.functions.treebank import TreebankRules
from linkloom.operators.triples import require_well_formed
from linkloom.plans.corpus import CorpusPlan
from linkloom.plans.inputs import InputFiles, require_choice
from linkloom.plans.knowledge import KnowledgeBase
from linkloom.sources import xml_export
from linkloom.sources.triple_files import REDIRECTS, TRIPLE_FILES, TYPES
from linkloom.storage.files import Folder
from linkloom.storage.outputs import StageRunner, read_or_build_stage, write_lines
from linkloom.storage.scratch import get_checkpoint_folder

GRAMMARS = {"basic": basic_grammar, "full": full_grammar}
TOKENISERS = {"simple": SentenceRules, "treebank": TreebankRules}
SENTENCE_CHOICES = ("last", "all")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CorpusResult:
    """The outputs of a completed run: the text folder, its lines with their IRIs, and the quarantine folder."""

    folder: Folder
    rows: DataFrame
    quarantine: Folder


def _log_progress(stage_name: str) -> None:
    _log.info("stage finished: %s", stage_name)


@dataclass(frozen=True)
class CorpusJob:
    """Writes the corpus as text to the ``LANGUAGE-sentences`` folder under ``output``.

    filter_pages:     convert only pages that link to an entity according to the link file
    classes:          the entity classes to tag
    keep_class_order: use the order of ``classes`` as their precedence, instead of longest name first
    sentences:        ``last`` for each article's last tagged sentence, or ``all`` for every tagged sentence
    keep_empty_lines: write an empty line for an article without a tagged sentence
    strict:           fail on a malformed triple line instead of quarantining it
    grammar:          one of ``GRAMMARS``
    tokeniser:        one of ``TOKENISERS``
    tag_repeats:      also tag unlinked mentions of a name that is linked elsewhere in the same article
    work:             directory for stage checkpoints; defaults to a location under ``spark.checkpoint.dir``
    """

    inputs: InputFiles
    output: str
    filter_pages: bool = True
    classes: tuple[str, ...] = ENTITY_CLASSES
    keep_class_order: bool = False
    sentences: str = "last"
    keep_empty_lines: bool = True
    strict: bool = False
    grammar: str = "basic"
    tokeniser: str = "simple"
    tag_repeats: bool = False
    work: str | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.filter_pages, bool):
            raise ValueError(
                f"the page filter flag must be true or false, not {self.filter_pages!r}"
            )
        if not self.classes:
            raise ValueError("there must be at least one class")
        require_choice("sentences", self.sentences, SENTENCE_CHOICES)
        require_choice("grammar", self.grammar, GRAMMARS)
        require_choice("tokeniser", self.tokeniser, TOKENISERS)

    def run(
        self, spark: SparkSession, on_progress: Callable[[str], None] = _log_progress
    ) -> CorpusResult:
        """Build the corpus, failing if its folder exists. ``on_progress`` is called after each stage.

        Stage checkpoints are keyed by a fingerprint of the arguments and input files, so an interrupted
        run resumes after its last completed stage, and any change to either starts a new run.
        A successful run deletes its checkpoints, except the one backing the returned rows.
        """
        output = Folder(spark, self.output)
        language = self.inputs.edition.language
        folder = output / f"{language}-sentences"
        folder.require_absent()
        run_id = self._fingerprint(spark)
        stages = StageRunner(
            Folder(spark, self.work or get_checkpoint_folder(spark))
            / f"corpus-{run_id}",
            on_progress,
        )
        quarantine = output / f"{language}-quarantine" / run_id

        plan = CorpusPlan(
            knowledge=self._checked_knowledge(spark, stages, quarantine),
            articles=self._checked_articles(spark, stages, quarantine),
            edition=self.inputs.edition,
            filter_pages=self.filter_pages,
            grammar=GRAMMARS[self.grammar],
            sentence_rules=TOKENISERS[self.tokeniser],
            tag_repeats=self.tag_repeats,
            store=stages.store("plain_texts"),
        )
        sentences = stages.table("sentences", lambda: self._lines_of(plan))
        write_lines(sentences, "sentence", folder)
        stages.keep_only("sentences")
        return CorpusResult(folder, sentences, quarantine)

    @property
    def _triple_files(self) -> tuple[str, ...]:
        return TRIPLE_FILES if self.filter_pages else (TYPES, REDIRECTS)

    def _fingerprint(self, spark: SparkSession) -> str:
        run_signature = repr((self, self.inputs.fingerprint(spark, self._triple_files)))
        return hashlib.sha256(run_signature.encode()).hexdigest()[:16]

    def _checked_knowledge(
        self, spark: SparkSession, stages: StageRunner, quarantine: Folder
    ) -> KnowledgeBase:
        classes = (
            tuple(dict.fromkeys(self.classes))
            if self.keep_class_order
            else sort_by_precedence(self.classes)
        )
        materialize_fn = stages.store("triples", partition_by=["file"])
        knowledge, rejects = self.inputs.knowledge(spark, classes).read_once(
            self._triple_files, materialize_fn
        )
        if self.strict:
            require_well_formed(rejects)
        else:
            read_or_build_stage(quarantine / "triple_lines", lambda: rejects)
        knowledge.entities = stages.store("entities")(knowledge.entities)
        return knowledge

    def _checked_articles(
        self, spark: SparkSession, stages: StageRunner, quarantine: Folder
    ) -> DataFrame:
        if self.inputs.article_format != "xml":
            return self.inputs.read_articles(spark)
        pages = xml_export.read_pages(
            spark,
            self.inputs.articles,
            self.inputs.page_separator,
            stages.store("pages"),
        )
        read_or_build_stage(
            quarantine / "pages", lambda: xml_export.filter_rejected_pages(pages)
        )
        return xml_export.filter_valid_pages(pages).drop("page_id")

    def _lines_of(self, plan: CorpusPlan) -> DataFrame:
        sentences = (
            plan.tagged_sentences if self.sentences == "all" else plan.last_sentences
        )
        return (
            sentences
            if self.keep_empty_lines
            else sentences.filter(col("sentence") != "")
        )
