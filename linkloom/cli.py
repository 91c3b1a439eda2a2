"""The command line: ``python -m linkloom COMMAND ...``, or ``spark-submit linkloom/__main__.py COMMAND ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linkloom.edition import DEFAULT_HOST, ENTITY_CLASSES, REDIRECT_KEYWORDS, Edition
from linkloom.operators.sentences import label_gold_documents, label_sentences
from linkloom.plans import exports
from linkloom.plans.corpus_job import GRAMMARS, SENTENCE_CHOICES, TOKENISERS, CorpusJob
from linkloom.plans.inputs import ARTICLE_FORMATS, TRIPLE_FORMATS, InputFiles
from linkloom.session import get_or_create_session
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.triple_files import TYPES, read_lines, require_edition

Command = Callable[[SparkSession, argparse.Namespace], None]


def parse_flag(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"must be true or false, not {text!r}")
    return text.lower() == "true"


def _names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"must be KEY=VALUE, not {text!r}")
    return key, value


def _build_input_files(args: argparse.Namespace) -> InputFiles:
    edition = Edition(args.language, args.host, args.redirect_keywords)
    return InputFiles(
        edition,
        args.articles,
        args.triples,
        args.article_format,
        args.triple_format,
        args.separator,
    )


def _get_validated_inputs(spark: SparkSession, args: argparse.Namespace) -> InputFiles:
    """The input files, after making sure that a wrong host cannot pass for a corpus without entities."""
    inputs = _build_input_files(args)
    require_edition(inputs.read_lines(spark, TYPES), inputs.edition)
    return inputs


def corpus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the tagged sentences as OUTPUT/LANGUAGE-sentences."""
    job = CorpusJob(
        _get_validated_inputs(spark, args),
        args.output,
        args.filter_pages,
        classes=args.classes,
        keep_class_order=args.keep_class_order,
        sentences=args.sentences,
        keep_empty_lines=not args.drop_empty_lines,
        strict=args.strict,
        grammar=args.grammar,
        tokeniser=args.tokeniser,
        tag_repeats=args.tag_repeats,
        work=args.work,
    )
    result = job.run(spark)
    print(f"sentences: {result.folder}\nquarantine: {result.quarantine}")


def alt_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every linked name as a sorted label line to OUTPUT/alt_names_LANGUAGE.ttl."""
    plan = _get_validated_inputs(spark, args).plan(spark, args.filter_pages)
    exports.export_alternative_names(plan, args.output, args.single_file)


def gazetteer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the dictionary of names, entities and classes as the table OUTPUT/gazetteer_LANGUAGE."""
    exports.export_gazetteer(
        _get_validated_inputs(spark, args).plan(
            spark, args.filter_pages, all_classes=True
        ),
        args.output,
    )


def linked_texts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write running texts with the place, entity and class of each typed link as OUTPUT/LANGUAGE-linked-texts."""
    plan = _get_validated_inputs(spark, args).plan(spark, args.filter_pages)
    exports.export_linked_texts(plan, f"{args.output}/{args.language}-linked-texts")


def redirects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive OUTPUT/redirects_transitive_LANGUAGE.ttl from the redirect pages among the articles."""
    inputs = _build_input_files(args)
    exports.export_redirects(inputs.read_articles(spark), inputs.edition, args.output)


def convert_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert an XML page export to article sequence files."""
    exports.convert_dump(
        spark, args.export, args.output, args.quarantine, args.separator
    )


def columns(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a folder of tagged sentences, or a table of hand-annotated documents, with one token per line."""
    if args.gold:
        labelled = label_gold_documents(
            spark.read.schema(SCHEMAS["gold_docs"]).parquet(args.source)
        )
    else:
        sentences = (
            read_lines(spark, args.source).toDF("sentence").filter("sentence != ''")
        )
        labelled = label_sentences(sentences, args.classes)
    exports.export_columns(labelled, args.output, args.iob)


def _add_separator(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--separator",
        help="for XML files of single pages: the string that ends each record",
    )


def _add_input_arguments(
    parser: argparse.ArgumentParser, page_filter: bool = True
) -> None:
    parser.add_argument("language", help="the edition's language code, such as pt")
    parser.add_argument("articles", help="the folder of articles, or an XML export")
    parser.add_argument(
        "triples",
        help="the folder with instance_types_LANGUAGE.ttl and the other triple files",
    )
    parser.add_argument("output", help="the folder under which the result is written")
    if page_filter:
        explanation = (
            "true (default) to use only articles that link to an entity, or false"
        )
        parser.add_argument(
            "filter_pages", nargs="?", type=parse_flag, default=True, help=explanation
        )
    parser.add_argument("--article-format", choices=ARTICLE_FORMATS, default="sequence")
    _add_separator(parser)
    parser.add_argument("--triple-format", choices=TRIPLE_FORMATS, default="text")
    parser.add_argument(
        "--host",
        default=DEFAULT_HOST,
        help="the host in resource IRIs (default: %(default)s)",
    )
    parser.add_argument(
        "--redirect-keywords",
        type=_names,
        default=REDIRECT_KEYWORDS,
        help="comma-separated",
    )


def _add_corpus_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--classes",
        type=_names,
        default=ENTITY_CLASSES,
        help="comma-separated class names",
    )
    parser.add_argument(
        "--keep-class-order",
        action="store_true",
        help="let earlier classes beat later ones",
    )
    parser.add_argument(
        "--sentences",
        choices=SENTENCE_CHOICES,
        default="last",
        help="tagged sentences per article",
    )
    parser.add_argument(
        "--drop-empty-lines",
        action="store_true",
        help="skip articles without a tagged sentence",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed triple line"
    )
    parser.add_argument("--grammar", choices=GRAMMARS, default="basic")
    parser.add_argument("--tokeniser", choices=TOKENISERS, default="simple")
    parser.add_argument(
        "--tag-repeats",
        action="store_true",
        help="also tag bare repeats of linked names",
    )
    parser.add_argument(
        "--work",
        help="where restartable stages are kept; by default spark.checkpoint.dir",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Named-entity corpora from linked articles."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.add_argument(
            "--conf", type=_setting, action="append", default=[], help="a Spark setting"
        )
        subparser.set_defaults(run=run)
        return subparser

    corpus_parser = command(corpus)
    _add_input_arguments(corpus_parser)
    _add_corpus_options(corpus_parser)

    names_parser = command(alt_names)
    _add_input_arguments(names_parser)
    names_parser.add_argument(
        "--single-file", action="store_true", help="write one file, from one task"
    )

    _add_input_arguments(command(gazetteer))
    _add_input_arguments(command(linked_texts))
    _add_input_arguments(command(redirects), page_filter=False)

    dump_parser = command(convert_dump)
    dump_parser.add_argument("export", help="an XML export, or a folder of them")
    dump_parser.add_argument("output", help="the new folder of sequence files")
    dump_parser.add_argument(
        "quarantine", help="the new table of ill-formed and untitled pages"
    )
    _add_separator(dump_parser)

    columns_parser = command(columns)
    columns_parser.add_argument(
        "source", help="a folder of tagged sentences, or with --gold a Parquet table"
    )
    columns_parser.add_argument("output", help="the new text folder")
    columns_parser.add_argument(
        "--gold", action="store_true", help="the source holds hand-annotated documents"
    )
    columns_parser.add_argument(
        "--classes",
        type=_names,
        default=ENTITY_CLASSES,
        help="comma-separated class names",
    )
    columns_parser.add_argument(
        "--iob", action="store_true", help="prefix entity labels with B- and I-"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    args.run(
        get_or_create_session(f"linkloom {args.run.__name__}", dict(args.conf)), args
    )
