"""Association rules and recommendations based on co-purchase weights."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_map, aliased_columns
from tillroll.operators.ordering import top_n_per_group, with_preceding_sum
from tillroll.operators.products.pairs import symmetrize_pairs
from tillroll.session import run_concurrently, get_parallelism
from tillroll.sources.scratch import SizedTable, checkpoint, measure, written
from tillroll.sources.tables import create_small_table

# Number of purchases whose votes one task can aggregate in memory.
PURCHASES_PER_TASK = 100_000


def compute_association_rules(products: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each pair, in both directions."""
    per_product = products.groupBy("stock_code").agg(
        *aliased_columns(baskets="count(DISTINCT invoice_no)")
    )
    basket_counts, total_baskets = run_concurrently(
        products.sparkSession,
        lambda: measure(per_product).join_side,
        products.select("invoice_no").distinct().count,
    )
    return (
        symmetrize_pairs(pairs, "antecedent", "consequent")
        .join(basket_counts.toDF("antecedent", "antecedent_baskets"), "antecedent")
        .join(basket_counts.toDF("consequent", "consequent_baskets"), "consequent")
        .select(
            "antecedent",
            "consequent",
            "weight",
            *aliased_columns(
                support=f"weight / {total_baskets}",
                confidence="weight / antecedent_baskets",
                lift=f"confidence * {total_baskets} / consequent_baskets",
            ),
        )
    )


def get_top_neighbors(pairs: DataFrame, count: int = 5) -> DataFrame:
    """Return each product's top `count` neighbors by weight, breaking ties by lowest stock code."""
    neighbors = symmetrize_pairs(pairs, "stock_code", "companion")
    ranked = top_n_per_group(
        neighbors, ["stock_code"], "weight DESC, companion", count, "companion_rank"
    )
    return ranked.select("stock_code", "companion_rank", "companion", "weight")


def _partition_votes_by_customer(
    purchases: DataFrame, product_votes: SizedTable
) -> DataFrame:
    """Join distinct purchases to their weighted neighbor votes, partitioned by customer_id.

    Votes far outnumber purchases, so they are only expanded into rows after the last shuffle.
    """
    num_partitions = max(
        get_parallelism(purchases.sparkSession), purchases.count() // PURCHASES_PER_TASK
    )
    if product_votes.fits_broadcast:
        distinct_purchases = purchases.repartition(
            num_partitions, "customer_id"
        ).distinct()
        return distinct_purchases.join(product_votes.join_side, "stock_code")
    vote_arrays = product_votes.frame.groupBy("stock_code").agg(
        *aliased_columns(votes="collect_list(struct(companion, weight))")
    )
    return (
        written(purchases.distinct())
        .join(written(vote_arrays).hint("merge"), "stock_code")
        .repartition(num_partitions, "customer_id")
        .selectExpr("customer_id", "stock_code", "inline(votes)")
    )


def recommend_products(
    products: DataFrame, edges: DataFrame, count: int = 5, num_neighbors: int = 15
) -> DataFrame:
    """Recommend each customer's top `count` unpurchased products by co-purchase score.

    Each purchased product votes for its top `num_neighbors` neighbors, weighted by edge weight.
    """
    neighbors = measure(
        get_top_neighbors(edges, num_neighbors).select(
            "stock_code", "companion", "weight"
        )
    )
    # Zero-weight self-loops flag purchased products, avoiding a second join to exclude them.
    self_loops = neighbors.frame.selectExpr("stock_code", "stock_code", "0").distinct()
    product_votes = measure(neighbors.frame.union(self_loops))
    purchases = products.filter("customer_id IS NOT NULL").select(
        "customer_id", "stock_code"
    )
    candidates = (
        _partition_votes_by_customer(written(purchases), product_votes)
        .groupBy("customer_id", "companion")
        .agg(
            *aliased_columns(
                score="sum(weight)", is_owned="bool_or(companion = stock_code)"
            )
        )
        .filter("NOT is_owned")
    )
    ranked = top_n_per_group(
        candidates, ["customer_id"], "score DESC, companion", count, "suggestion_rank"
    )
    return ranked.selectExpr(
        "customer_id", "suggestion_rank", "companion AS stock_code", "score"
    )


def recommend_popular_products(
    products: DataFrame, purchases: DataFrame, count: int = 5
) -> DataFrame:
    """Recommend the top `count` unpurchased products by invoice count to customers in `purchases`.

    For a customer with n purchased products, only the top n + `count` best sellers are candidates.
    """
    popularity = aliased_columns(
        place="struct(-count(DISTINCT invoice_no), stock_code)"
    )
    popularity_ranks = with_preceding_sum(
        checkpoint(products.groupBy("stock_code").agg(*popularity)), [], "place"
    )
    candidates = (
        purchases.groupBy("customer_id")
        .count()
        .selectExpr(
            "customer_id", f"explode(sequence(0, count + {count - 1})) AS preceding"
        )
        .join(measure(popularity_ranks.drop("place")).join_side, "preceding")
        .join(purchases, purchases.columns, "anti")
    )
    ranked = top_n_per_group(
        candidates, ["customer_id"], "preceding", count, "suggestion_rank"
    )
    return ranked.select("customer_id", "suggestion_rank", "stock_code")


def evaluate_recommendations(
    products: DataFrame, edges: DataFrame, holdout: DataFrame, count: int = 5
) -> DataFrame:
    """Evaluate graph and popularity recommendations against new purchases at each rank cutoff.

    Only customers in `products` who buy a new product in the later `holdout` lines are evaluated.
    """
    purchase_keys = ["customer_id", "stock_code"]
    past_purchases, holdout_purchases = (
        checkpoint(
            lines.filter("customer_id IS NOT NULL").select(*purchase_keys).distinct()
        )
        for lines in (products, holdout)
    )
    new_purchases = checkpoint(
        holdout_purchases.join(past_purchases, purchase_keys, "anti").join(
            past_purchases, "customer_id", "semi"
        )
    )
    eval_customers = measure(
        new_purchases.groupBy("customer_id").agg(
            *aliased_columns(new_products="count(*)")
        )
    )
    past_purchases = checkpoint(
        past_purchases.join(eval_customers.join_side, "customer_id", "semi")
    )
    graph_recs = recommend_products(past_purchases, edges, count).selectExpr(
        "* EXCEPT (score)", "'graph' AS method"
    )
    popular_recs = recommend_popular_products(
        products, past_purchases, count
    ).selectExpr("*", "'popular' AS method")
    totals = (
        graph_recs.union(popular_recs)
        .join(new_purchases.selectExpr("*", "true AS is_hit"), purchase_keys, "left")
        .withColumns(column_map(cutoff=f"explode(sequence(suggestion_rank, {count}))"))
        .groupBy("method", "cutoff", "customer_id")
        .agg(*aliased_columns(suggested="count(*)", found="count(is_hit)"))
        .join(eval_customers.join_side, "customer_id")
        .groupBy("method", "cutoff")
        .agg(
            *aliased_columns(
                suggestions="sum(suggested)",
                hits="sum(found)",
                customers_hit="count_if(found > 0)",
                recalls="sum(found / new_products)",
            )
        )
    )
    grid_rows = (
        (method, cutoff + 1)
        for method in ("graph", "popular")
        for cutoff in range(count)
    )
    grid = create_small_table(
        products.sparkSession, grid_rows, "method string, cutoff int"
    )
    filled_totals = grid.join(totals, grid.columns, "left").fillna(0)
    return filled_totals.selectExpr(
        *grid.columns,
        f"{eval_customers.rows}L AS customers",
        "suggestions",
        "hits",
        "customers_hit",
        "try_divide(hits, suggestions) AS hit_share",
        f"try_divide(recalls, {eval_customers.rows}) AS mean_recall",
    )
