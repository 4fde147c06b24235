"""Remove boilerplate lines, including those with variable fields such as dates or names.

Templates are mined with a fixed-depth parse tree, as in log parsers (He, Zhu, Zheng and Lyu,
"Drain", 2017), but from corpus-wide counts, so the result does not depend on input order:

1. Obvious variables, such as numbers and addresses, are masked with a wildcard. The masked token
   sequence is the line's *shape*.
2. Each shape is assigned to a *leaf* by its token count and prefix tokens.
3. Within a leaf, shapes that share a segment of their remaining tokens (the ``stretches`` column)
   form a *cluster*. There is one more segment than the maximum number of variable fields, so all
   lines of a template share a cluster.
4. A cluster's *template* has the majority token at each position, or a wildcard if there is no
   majority. Shapes match the template if they differ from it in only a few positions.

Every shape is also its own template, which catches exact duplicates. The tree is traversed using
64-bit hashes, and tokens are only fetched for the few shapes in frequent clusters. No step uses a
Python UDF.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.llm.expressions import WORD_PATTERN, let, split_words
from sheetmill.llm.frames import join_as_struct, checkpoint_and_release, join_salted
from sheetmill.operators.partitioning import with_column_evaluated_once, null_safe_join
from sheetmill.storage.scratch import checkpoint

WILDCARD = "<*>"
# Tokens containing this pattern are treated as numbers, dates, ids, email addresses or URLs.
VARIABLE_TOKEN_PATTERN = "[0-9@]|://"
# Clusters with at most this many tokens are collected into a single row to compute their template.
GATHERED_TOKENS = 20_000


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Configuration for generalising lines into templates.

    Lines of a template share their first ``depth`` tokens. Apart from masked variables, a line may
    differ from its template in ``base_fields`` tokens or in one per ``tokens_per_field`` tokens,
    whichever is greater.

    Shorter matches are more likely to be coincidental, so they need more support. A match of fewer
    than ``sure_fixed`` tokens must occur in ``several_documents`` documents. A match of fewer than
    ``min_fixed`` tokens must occur in ``many_documents`` documents, cover half of the line, and
    start with a collocation: the odds ratio between the first token and the rest of the prefix must
    be at least ``phrase_odds``.
    """

    depth: int = 2
    base_fields: int = 3
    tokens_per_field: int = 10
    min_fixed: int = 4
    sure_fixed: int = 8
    several_documents: int = 5
    many_documents: int = 20
    phrase_odds: float = 10.0

    def fields(self, n_tokens: Column) -> Column:
        """Return the maximum number of tokens in which a line may differ from its template."""
        return F.greatest(
            F.lit(self.base_fields), (n_tokens / self.tokens_per_field).cast("int")
        )


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 2,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` documents.

    Adds ``n_lines`` (the input line count) and ``n_dropped``. Lines are split on ``\\n``. Retained
    lines are unchanged, and lines without a word are always retained. With ``keep_first``, the
    smallest ``doc_id`` for each template keeps its lines, so one copy of a heavily duplicated text
    is preserved.

    Null text stays null and has zero lines. Rows with the same id count as one document. Rows with
    a null id are excluded from document counts, but their recurring lines are still removed.
    """
    lines = checkpoint(_parse_lines(docs, config).drop("tokens"))
    shapes = lines.groupBy("shape", "leaf", "stretches").agg(
        F.count("*").alias("n_lines"), F.min("doc_id").alias("doc_id")
    )
    shapes = checkpoint_and_release(
        _filter_frequent_nodes(shapes, "leaf", min_documents, min_shapes=1)
    )
    exact_templates = shapes.filter(F.col("n_lines") >= min_documents).select(
        "shape", F.col("shape").alias("template"), F.lit(min_documents).alias("needed")
    )
    collocations = checkpoint_and_release(_find_collocations(lines, config))
    templates = _mine_templates(
        docs, shapes, collocations, config, min_documents
    ).union(exact_templates)

    line_locations = lines.select("doc_id", "content", "line_no", "shape")
    occurrences = checkpoint_and_release(
        join_salted(line_locations, templates, ["shape"])
    )
    frequent_templates = (
        occurrences.groupBy("template", "needed")
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.min("doc_id").alias("first_id"),
        )
        .filter(F.col("n_documents") >= F.greatest("needed", F.lit(min_documents)))
        .select("template", "first_id")
    )
    lines_to_drop = join_salted(occurrences, frequent_templates, ["template"])
    if keep_first:
        lines_to_drop = lines_to_drop.filter("NOT doc_id <=> first_id")
    return _remove_lines(docs, lines_to_drop)


def _prefix_hashes(config: TemplateTreeConfig) -> dict[str, Column]:
    """Return hash expressions for the first element of ``tokens`` and the rest of the prefix."""
    return {
        "opener": F.hash(F.slice("tokens", 1, 1)),
        "follower": F.hash(F.slice("tokens", 2, max(config.depth - 1, 1))),
    }


def _find_collocations(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return frequent line prefixes whose tokens co-occur more often than expected by chance."""
    pair_counts = checkpoint(
        lines.groupBy(*_prefix_hashes(config)).agg(
            F.count("*").cast("double").alias("n")
        )
    )
    frequent_pairs = pair_counts.filter(F.col("n") >= config.many_documents)
    for name in _prefix_hashes(config):
        totals = pair_counts.groupBy(name).agg(F.sum("n").alias(f"n_{name}"))
        frequent_pairs = null_safe_join(frequent_pairs, totals, [name])
    n_both = F.col("n")
    n_opener = F.col("n_opener")
    n_follower = F.col("n_follower")
    n_neither = (
        (pair_counts.agg(F.sum("n")).first()[0] or 0) - n_opener - n_follower + n_both
    )
    is_collocation = n_both * n_neither >= config.phrase_odds * (n_opener - n_both) * (
        n_follower - n_both
    )
    return frequent_pairs.filter(is_collocation).select(*_prefix_hashes(config))


def _tokenise_and_mask(line: Column) -> Column:
    """Tokenise a line and mask its variables. Lines with only variables are data, so stay as is."""
    masked = F.regexp_replace(
        line, rf"(?<!\S)[a-z]*+(?=\S)\S*?(?:{VARIABLE_TOKEN_PATTERN})\S*", WILDCARD
    )
    masked_tokens = let(
        masked,
        lambda text: _split_line(F.when(text.rlike(r"\p{L}"), text).otherwise(line)),
    )
    return F.when(line.rlike("[0-9@:]"), masked_tokens).otherwise(_split_line(line))


def _split_line(line: Column) -> Column:
    """Split a line into words, skipping per-word regex matching in the common space-only case."""
    by_spaces = F.array_remove(F.split(line, " "), "")
    return F.when(line.rlike(r"[\x09-\x0D]"), split_words(line)).otherwise(by_spaces)


def _parse_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the location, tokens and parse tree hashes of each line that contains a word."""
    lines = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
        .select(
            "doc_id",
            "content",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
    )
    n_segments = config.fields(F.size("tokens")) + 1
    n_suffix_tokens = F.greatest(F.size("tokens") - config.depth, F.lit(0)).cast("long")

    def hash_segment(index: Column) -> Column:
        start, end = (
            (n_suffix_tokens * bound / n_segments).cast("int")
            for bound in (index, index + 1)
        )
        return F.hash(F.slice("tokens", config.depth + start + 1, end - start))

    return with_column_evaluated_once(
        lines, "tokens", _tokenise_and_mask(F.col("line"))
    ).select(
        "doc_id",
        "content",
        "line_no",
        "tokens",
        F.xxhash64("tokens").alias("shape"),
        F.xxhash64(F.size("tokens"), F.slice("tokens", 1, config.depth)).alias("leaf"),
        F.transform(F.sequence(F.lit(0), n_segments - 1), hash_segment).alias(
            "stretches"
        ),
        *(value.alias(name) for name, value in _prefix_hashes(config).items()),
    )


def _filter_frequent_nodes(
    shapes: DataFrame, node_col: str, min_lines: int, min_shapes: int
) -> DataFrame:
    """Keep shapes whose tree node has enough lines and shapes to contain a recurring template."""
    frequent_nodes = (
        shapes.groupBy(node_col)
        .agg(
            ((F.sum("n_lines") >= min_lines) & (F.count("*") >= min_shapes)).alias(
                "is_crowded"
            )
        )
        .filter("is_crowded")
    )
    return join_salted(shapes, frequent_nodes.select(node_col), [node_col])


def _deduplicate_clusters(members: DataFrame) -> DataFrame:
    """Keep one cluster per distinct set of shapes, as long, similar lines share many clusters.

    Adds the cluster's shape count (``n_shapes``) and line count (``voters``) to each member.
    """
    size_aggs = F.count("*").alias("n_shapes"), F.sum("n_lines").alias("voters")
    unique_clusters = (
        members.groupBy("cluster")
        .agg(
            F.bit_xor("shape").alias("shapes"),
            F.min("shape").alias("first"),
            *size_aggs,
        )
        .groupBy("shapes", "first", "n_shapes", "voters")
        .agg(F.min("cluster").alias("cluster"))
    )
    return join_salted(members, unique_clusters.drop("shapes", "first"), ["cluster"])


def _is_small_cluster() -> Column:
    return F.col("n_shapes") * F.size("tokens") <= GATHERED_TOKENS


def _majority_vote_in_row(member_tokens: DataFrame) -> DataFrame:
    """Compute the ``fixed`` tokens of each small cluster using the Boyer-Moore majority vote."""

    def make_state(token: Column, lead: Column) -> Column:
        return F.struct(token.alias("token"), lead.cast("long").alias("lead"))

    def find_candidate(_: Column, position: Column) -> Column:
        def update_state(acc: Column, shape: Column) -> Column:
            token = F.get(shape.tokens, position)
            return (
                F.when(token == acc.token, make_state(token, acc.lead + shape.n_lines))
                .when(
                    acc.lead >= shape.n_lines,
                    make_state(acc.token, acc.lead - shape.n_lines),
                )
                .otherwise(make_state(token, shape.n_lines - acc.lead))
            )

        final_state = F.aggregate(
            "shapes", make_state(F.lit(""), F.lit(0)), update_state
        )
        return F.struct(position.alias("position"), final_state.token.alias("token"))

    def has_majority(candidate: Column) -> Column:
        def add_votes(votes: Column, shape: Column) -> Column:
            is_match = F.get(shape.tokens, candidate.position) == candidate.token
            return F.when(is_match, votes + shape.n_lines).otherwise(votes)

        return 2 * F.aggregate("shapes", F.lit(0).cast("long"), add_votes) > F.col(
            "voters"
        )

    small_clusters = (
        member_tokens.filter(_is_small_cluster())
        .groupBy("cluster", "voters")
        .agg(F.collect_list(F.struct("n_lines", "tokens")).alias("shapes"))
    )
    fixed_tokens = F.filter(
        F.transform(F.col("shapes")[0].tokens, find_candidate), has_majority
    )
    templates = with_column_evaluated_once(small_clusters, "fixed", fixed_tokens)
    return templates.filter("size(fixed) > 0").select("cluster", "fixed")


def _majority_vote_distributed(member_tokens: DataFrame) -> DataFrame:
    """Compute the ``fixed`` tokens of each large cluster using a distributed aggregation."""
    return (
        member_tokens.filter(~_is_small_cluster())
        .select(
            "cluster",
            "voters",
            "n_lines",
            F.posexplode("tokens").alias("position", "token"),
        )
        .groupBy("cluster", "voters", "position", "token")
        .agg(F.sum("n_lines").alias("votes"))
        .filter("2 * votes > voters")
        .groupBy("cluster")
        .agg(F.sort_array(F.collect_list(F.struct("position", "token"))).alias("fixed"))
    )


def _mine_templates(
    docs: DataFrame,
    shapes: DataFrame,
    collocations: DataFrame,
    config: TemplateTreeConfig,
    min_lines: int,
) -> DataFrame:
    """Map each ``shape`` to the ``template`` of every frequent cluster that it matches.

    A template appears once per similarity tier, with that tier's minimum document count in
    ``needed``.
    """
    cluster_ids = F.transform(
        "stretches", lambda segment, index: F.xxhash64("leaf", index, segment)
    )
    members = shapes.select(
        "shape", "n_lines", "doc_id", F.explode(cluster_ids).alias("cluster")
    )
    members = checkpoint_and_release(
        _filter_frequent_nodes(members, "cluster", min_lines, min_shapes=2)
    )
    members = checkpoint_and_release(_deduplicate_clusters(members))
    source_docs = docs.select("doc_id", "text").join(members, "doc_id", "left_semi")
    member_tokens = (
        _parse_lines(source_docs, config)
        .select("shape", *_prefix_hashes(config), "tokens")
        .dropDuplicates(["shape"])
        .join(members.drop("doc_id"), "shape")
    )
    member_tokens = checkpoint_and_release(member_tokens)

    templates = _majority_vote_in_row(member_tokens).union(
        _majority_vote_distributed(member_tokens)
    )
    n_matching = F.size(
        F.filter("fixed", lambda x: F.get("tokens", x.position) == x.token)
    )
    tier_thresholds = F.array(
        F.when(F.col("agreeing") >= config.sure_fixed, min_lines),
        F.when(F.col("agreeing") >= config.min_fixed, config.several_documents),
    )
    matches = checkpoint_and_release(
        with_column_evaluated_once(
            join_salted(member_tokens, templates, ["cluster"]), "agreeing", n_matching
        )
        .withColumns({"length": F.size("tokens"), "fixed": F.xxhash64("fixed")})
        .filter(F.col("agreeing") >= F.col("length") - config.fields(F.col("length")))
        .select("shape", *_prefix_hashes(config), "length", "fixed", "agreeing")
    )
    tiered_matches = matches.withColumn(
        "needed", F.explode(F.array_compact(tier_thresholds))
    )
    short_matches = matches.filter(
        f"agreeing BETWEEN 2 AND {config.min_fixed - 1} AND 2 * agreeing >= length"
    )
    collocation_matches = join_salted(short_matches, collocations, collocations.columns)
    return (
        tiered_matches.unionByName(
            collocation_matches.withColumn("needed", F.lit(config.many_documents))
        )
        .select(
            "shape", F.xxhash64("length", "fixed", "needed").alias("template"), "needed"
        )
        .distinct()
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    drops_by_doc = lines_to_drop.groupBy("doc_id", "content").agg(
        F.collect_set("line_no").alias("line_nos")
    )
    joined, struct_col = join_as_struct(
        docs, drops_by_doc, {"doc_id": F.col("doc_id"), "content": F.xxhash64("text")}
    )
    line_nos = F.col(struct_col).line_nos
    lines = F.split("text", "\n")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    output_columns = {
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_dropped": F.coalesce(F.array_size(line_nos), F.lit(0)).cast("long"),
        "text": F.when(line_nos.isNull(), F.col("text")).otherwise(
            let(lines, join_remaining_lines)
        ),
    }
    return joined.withColumns(output_columns).drop(struct_col)
