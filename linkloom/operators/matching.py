"""Dictionary-based name matching in tokenised documents, for dictionaries of any size.

Matching runs in stages: short phrases are extracted at tokens that may start a name, a join keeps
those that are names or prefixes of long names, and long phrases are built only where a prefix
matches. Names of any length are supported, and no task has to load the whole dictionary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    format_string,
    inline,
    isnull,
    lag,
    least,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from linkloom.functions.arrays import array_scan
from linkloom.functions.labels import entity_names
from linkloom.functions.links import class_label
from linkloom.functions.strings import regexp_find_all, interleave, let
from linkloom.functions.tokens import TOKEN, first_token, tokenise_text
from linkloom.operators.annotation import extract_mentions, with_classes
from linkloom.operators.articles import article_plain_text
from linkloom.operators.classes import highest_precedence_class
from linkloom.operators.columns import explode_with_position, with_pushdown_barrier
from linkloom.operators.joins import (
    join_document_results,
    skew_join,
    approx_semi_join_filter,
)
from linkloom.storage.scratch import materialize

_SHORT_NAME_TOKENS = 4


def _normalise_names(entries: DataFrame) -> DataFrame:
    """Replace ``name`` with its space-joined tokens and drop rows whose name has no tokens."""
    return with_pushdown_barrier(
        entries, "name", array_join(tokenise_text(col("name")), " ")
    ).filter(col("name") != "")


def build_name_dictionary(
    entries: DataFrame, classes: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*scope, name, cls)``: normalised, deduplicated names with their highest-precedence class."""
    return (
        _normalise_names(entries)
        .groupBy(*scope, "name")
        .agg(highest_precedence_class(classes).alias("cls"))
    )


def match_names(documents: DataFrame, dictionary: DataFrame, key: str) -> DataFrame:
    """Return the non-overlapping, leftmost-longest matches from ``find_all_matches``."""
    return _resolve_overlaps(find_all_matches(documents, dictionary, key), key)


def find_all_matches(
    documents: DataFrame, dictionary: DataFrame, key: str
) -> DataFrame:
    """Return ``(key, token_no, n_tokens, name, cls)`` for every match, including nested and overlapping ones.

    ``documents`` must have a unique ``key`` and an array of ``tokens`` without spaces. If the dictionary also has
    the ``key`` column, each document is matched only against its own names. Extra dictionary columns are passed
    through like ``cls``. The documents are read once but the dictionary several times, so materialize it first.
    """
    scope = [key] if key in dictionary.columns else []
    join_keys = [*scope, "name"]
    name_length = size(split("name", " "))
    documents = _repartition_documents(documents, key)

    def extend_prefixes(
        phrases: DataFrame, names: DataFrame, prefix_length: int, next_length: Column
    ) -> DataFrame:
        prefix_index = names.groupBy(*scope, _name_prefix(prefix_length)).agg(
            collect_set(next_length).alias("lengths")
        )
        return _join_and_extract_phrases(
            documents, skew_join(phrases, prefix_index, join_keys), key
        )

    token_rows = explode_with_position(
        documents, "tokens", "token_no", "name", key, "tokens"
    )
    if scope:
        # Per-document names grow with the corpus and can saturate the bitmap, so a join verifies each first token.
        first_token_filter = approx_semi_join_filter(
            dictionary.select(key, _name_prefix(1))
        )
        # Few phrases remain after that join. Broadcasting the names would avoid shuffling the phrases but extract them twice.
        dictionary = dictionary.hint("merge")
        short_phrases = extend_prefixes(
            first_token_filter(token_rows.drop("tokens")),
            dictionary,
            1,
            least(name_length, lit(_SHORT_NAME_TOKENS)),
        )
    else:
        short_phrases = _short_phrase_candidates(token_rows, dictionary, key)
    long_phrases = extend_prefixes(
        short_phrases,
        dictionary.filter(name_length > _SHORT_NAME_TOKENS),
        _SHORT_NAME_TOKENS,
        name_length,
    )
    # With n_tokens on the dictionary side, both short-phrase joins need the same columns and reuse one shuffle.
    names = dictionary.withColumn("n_tokens", name_length)
    return skew_join(short_phrases, names, join_keys).union(
        skew_join(long_phrases, names, join_keys)
    )


def _repartition_documents(documents: DataFrame, key: str) -> DataFrame:
    """Filter and repartition documents for the join in ``_join_and_extract_phrases``, so all steps share one scan.

    Tokens are shuffled as a single string, which is less than half the size of an array.
    """
    texts = documents.filter(col(key).isNotNull()).select(
        key, array_join("tokens", " ", "").alias("text")
    )
    return texts.repartition(key).select(key, split("text", " ").alias("tokens"))


def _name_prefix(prefix_length: int) -> Column:
    return substring_index("name", " ", prefix_length).alias("name")


def _short_phrase_candidates(
    token_rows: DataFrame, dictionary: DataFrame, key: str
) -> DataFrame:
    """Find short names and prefixes of long names without shuffling the tokens. May return false positives."""
    prefixes = (
        struct(lit(prefix_length).alias("width"), _name_prefix(prefix_length))
        for prefix_length in (1, _SHORT_NAME_TOKENS)
    )
    prefix_filter = approx_semi_join_filter(dictionary.select(inline(array(*prefixes))))
    start_positions = prefix_filter(token_rows.withColumn("width", lit(1)))
    phrases = _extract_phrases(
        start_positions.withColumn(
            "lengths", sequence(lit(1), lit(_SHORT_NAME_TOKENS))
        ),
        key,
    )
    return prefix_filter(phrases.withColumn("width", lit(_SHORT_NAME_TOKENS))).drop(
        "width"
    )


def _join_and_extract_phrases(
    documents: DataFrame, start_positions: DataFrame, key: str
) -> DataFrame:
    """Join start positions to their documents, then apply ``_extract_phrases``."""
    per_document = start_positions.groupBy(key).agg(
        collect_list(struct("token_no", "lengths")).alias("starts")
    )
    return _extract_phrases(
        join_document_results(documents, per_document, key).select(
            key, "tokens", inline("starts")
        ),
        key,
    )


def _extract_phrases(start_positions: DataFrame, key: str) -> DataFrame:
    """Extract a phrase for each of the ``lengths`` at each ``token_no``, skipping any that run past ``tokens``."""
    tokens = col("tokens")
    token_no = col("token_no")
    n_tokens = col("n_tokens")
    # Unlike higher-order array functions, generators support codegen and pass the tokens on without copying.
    spans = start_positions.withColumn("n_tokens", explode("lengths"))
    phrase = when(
        token_no + n_tokens - 1 <= size(tokens),
        array_join(F.slice(tokens, token_no, n_tokens), " "),
    )
    return (
        with_pushdown_barrier(spans, "name", phrase)
        .select(key, token_no, "name")
        .filter(col("name") != "")
    )


def _resolve_overlaps(matches: DataFrame, key: str) -> DataFrame:
    """Keep the leftmost-longest matches. Selection is sequential only within each run of overlapping matches."""
    position_window = Window.partitionBy(key).orderBy("token_no", desc("n_tokens"))
    preceding_window = position_window.rowsBetween(Window.unboundedPreceding, -1)
    overlaps = F.max(col("token_no") + col("n_tokens")).over(preceding_window) > col(
        "token_no"
    )
    is_longest = ~lag("token_no").over(position_window).eqNullSafe(col("token_no"))
    flagged = matches.withColumns(
        {"opens_run": when(overlaps, 0).otherwise(1), "is_longest": is_longest}
    )
    runs = flagged.filter("is_longest").withColumn(
        "run", F.sum("opens_run").over(position_window)
    )

    def advance_cursor(cursor: Column, match: Column) -> Column:
        return when(
            match["token_no"] >= cursor, match["token_no"] + match["n_tokens"]
        ).otherwise(cursor)

    def select_non_overlapping(cursors: Column) -> Column:
        return F.filter(
            "matches", lambda match, index: match["token_no"] >= cursors[index]
        )

    match = struct(
        "token_no", "n_tokens", *matches.drop(key, "token_no", "n_tokens").columns
    )
    sorted_runs = runs.groupBy(key, "run").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    non_overlapping = let(
        array_scan(col("matches"), lit(0), advance_cursor), select_non_overlapping
    )
    return sorted_runs.select(
        key,
        inline(when(size("matches") > 1, non_overlapping).otherwise(col("matches"))),
    )


def _tokenise_articles(articles: DataFrame) -> DataFrame:
    return articles.select(
        "article_id", tokenise_text(article_plain_text()).alias("tokens")
    )


def match_names_in_articles(articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(iri, token_no, name, cls)`` for dictionary matches in the plain text of materialized articles."""
    matches = match_names(
        _tokenise_articles(articles), materialize(dictionary), "article_id"
    )
    return matches.join(articles.select("article_id", "iri"), "article_id").select(
        "iri", "token_no", "name", "cls"
    )


def compute_link_rates(articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(name, n_linked, n_articles, link_rate)`` for the names used in materialized articles.

    ``n_linked`` counts the distinct article IRIs that link the name, and ``n_articles`` those that use it at all.
    """
    dictionary = materialize(dictionary)
    documents = materialize(_tokenise_articles(articles))
    matches = find_all_matches(documents, dictionary, "article_id").select(
        "article_id", "name", "token_no"
    )
    forms = _normalise_names(
        articles.select(
            "article_id", explode_outer(array_distinct("links.form")).alias("name")
        )
    )
    # Links are the mentions with a null token_no. Dropping that column earlier would extract the short phrases twice.
    mentions = matches.unionByName(
        skew_join(forms, dictionary, "name", "left_semi"), allowMissingColumns=True
    )
    page_mentions = mentions.join(articles.select("article_id", "iri"), "article_id")
    per_page = page_mentions.groupBy("name", "iri").agg(
        bool_or(isnull("token_no")).alias("linked")
    )
    counts = per_page.groupBy("name").agg(
        count_if("linked").alias("n_linked"), count("*").alias("n_articles")
    )
    return counts.withColumn("link_rate", col("n_linked") / col("n_articles"))


def _unlinked_text() -> Column:
    # Plain text has no newlines, so replacing each link with one adds a boundary token that no match can span.
    return array_join("gaps", "\n")


def _unlinked_tokens(articles: DataFrame) -> DataFrame:
    """Return ``(article_id, tokens, openers)`` for articles with ``openers``: unlinked tokens that also start a link."""
    tokenised = with_pushdown_barrier(
        articles, "tokens", tokenise_text(_unlinked_text())
    )
    with_first_tokens = with_pushdown_barrier(
        tokenised,
        "openers",
        array_intersect("tokens", transform("links.form", first_token)),
    )
    return with_first_tokens.filter(size("openers") > 0).select(
        "article_id", "tokens", "openers"
    )


def _match_unlinked_mentions(
    articles: DataFrame, entity_classes: DataFrame, classes: Sequence[str]
) -> DataFrame:
    documents = materialize(_unlinked_tokens(articles))
    # A name can only occur unlinked if its first token does, so other links can skip the class lookup and matching.
    first_token_filter = approx_semi_join_filter(
        documents.select("article_id", explode("openers").alias("opener"))
    )
    links = extract_mentions(articles, "article_id").withColumnRenamed("form", "name")
    typed_links = with_classes(
        first_token_filter(
            with_pushdown_barrier(links, "opener", first_token(col("name")))
        ),
        entity_classes,
    )
    article_dictionary = materialize(
        build_name_dictionary(typed_links, classes, scope=["article_id", "iri"])
    )
    return match_names(documents, article_dictionary, "article_id")


def count_unlinked_mentions(
    articles: DataFrame, entity_classes: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return ``(iri, name, cls, n_repeats)``: unlinked mentions of names linked in the same materialized article."""
    return (
        _match_unlinked_mentions(articles, entity_classes, classes)
        .groupBy("iri", "name", "cls")
        .agg(count("*").alias("n_repeats"))
    )


def annotate_unlinked_mentions(
    articles: DataFrame, entity_classes: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Rewrite the mentions counted by ``count_unlinked_mentions`` as typed links in the materialized articles' ``gaps``."""
    padded_tokens = col("pieces")
    mentions = col("repeats")

    def slice_text(start: Column, end: Column) -> Column:
        return array_join(F.slice(padded_tokens, start, end - start), "")

    def text_between(previous: Column, following: Column) -> Column:
        return slice_text(
            coalesce(previous["end"], lit(1)),
            coalesce(following["token_no"], size(padded_tokens) + 1),
        )

    def format_typed_link(mention: Column) -> Column:
        link = format_string("<[$0|%s]>", mention["cls"])
        return regexp_replace(
            slice_text(mention["token_no"], mention["end"]), lit("[^ ].*"), link
        )

    span = struct("token_no", (col("token_no") + col("n_tokens")).alias("end"), "cls")
    article_spans = (
        _match_unlinked_mentions(articles, entity_classes, classes)
        .groupBy("article_id")
        .agg(collect_list(span).alias("repeats"))
    )
    # Tokens keep their leading spaces, so they concatenate to the original text and token positions are unchanged.
    padded_tokens_expr = when(
        mentions.isNotNull(), regexp_find_all(_unlinked_text(), rf" *(?:{TOKEN}|\z)")
    )
    tokenised = join_document_results(
        articles, article_spans, "article_id", "left"
    ).withColumns({"pieces": padded_tokens_expr, "repeats": sort_array(mentions)})
    text = interleave(
        zip_with(array_prepend(mentions, None), mentions, text_between),
        transform(mentions, format_typed_link),
    )
    gaps = when(mentions.isNull(), col("gaps")).otherwise(split(text, "\n"))
    return tokenised.withColumn("gaps", gaps).select(*articles.columns)


def compute_name_coverage(gold: DataFrame, entries: DataFrame) -> DataFrame:
    """Count labelled gold entities per genre and label by whether the ``(name, cls)`` entries agree, differ or lack them.

    A name counts as the same class if any of its entries has that class.
    """
    entities = (
        gold.select("genre", inline(entity_names(col("tokens"))))
        .groupBy("genre", "label", "name")
        .count()
    )
    dictionary = (
        _normalise_names(entries)
        .groupBy("name")
        .agg(collect_set(class_label(col("cls"))).alias("labels"))
    )
    is_same_class = array_contains("labels", col("label"))
    outcomes = {
        "n_same_class": is_same_class,
        "n_other_class": ~is_same_class,
        "n_unknown": is_same_class.isNull(),
    }
    return (
        skew_join(entities, dictionary, "name", "left")
        .groupBy("genre", "label")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            )
        )
    )
