"""Catalogue of the library's jobs over a folder of tables, by name.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans import crawl, deltas, pipeline, site, state
from linkrank.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # crawl adjacency
    "parse_adjacency": crawl.parse_adjacency_lines,
    "dedupe_pages": crawl.dedupe_crawl_pages,
    "out_degree": crawl.crawl_out_degree,
    "page_count": pipeline.page_count,
    "red_links": crawl.red_links,
    "dangling_pages": crawl.dangling_pages,
    "pages_without_inlinks": crawl.pages_without_inlinks,
    "wanted_pages": crawl.wanted_pages,
    "crawl_link_repair": crawl.crawl_link_repair,
    "html_link_graph": crawl.html_link_graph,
    "crawl_structure": crawl.crawl_structure,
    "crawl_graph_summary": crawl.crawl_graph_summary,
    "crawl_line_audit": crawl.crawl_line_audit,
    # crawl ranking
    "initial_state": pipeline.initial_state,
    "rank_run": pipeline.rank_run,
    "ranked_snapshots": pipeline.ranked_snapshots,
    "iteration_states": crawl.iteration_states,
    "rank_mass_by_iteration": crawl.rank_mass_by_iteration,
    "rank_change_by_iteration": crawl.rank_change_by_iteration,
    "report_changes": crawl.report_changes,
    "rank_stability_topk": crawl.rank_stability_topk,
    "top_ranked_pages": crawl.top_ranked_pages,
    "vote_contributors": crawl.vote_contributors,
    "rank_until_stable": crawl.rank_until_stable,
    "crawl_click_depth": crawl.crawl_click_depth,
    "approx_rank_quantiles": crawl.approx_rank_quantiles,
    # saved rank state
    "read_rank_state": state.read_rank_state,
    "write_rank_state": state.write_rank_state,
    "link_votes": state.link_votes,
    "vote_sums": state.vote_sums,
    "rank_step": state.rank_step,
    "significant_pages": state.significant_pages,
    "ranking_order": state.ranking_order,
    "rank_resume": state.rank_resume,
    "state_drift": state.state_drift,
    # site graph
    "site_adjacency": site.site_adjacency,
    "site_in_degree": site.site_in_degree,
    "site_top_linked": site.site_top_linked,
    "site_wanted_pages": site.site_wanted_pages,
    "site_broken_links": site.site_broken_links,
    "site_graph_summary": site.site_graph_summary,
    "site_rank_run": site.site_rank_run,
    "site_rank_restart": site.site_rank_restart,
    "host_rank_totals": site.host_rank_totals,
    "site_host_links": site.site_host_links,
    "site_related_pages": site.site_related_pages,
    "site_topic_ranks": site.site_topic_ranks,
    "site_search_index": site.site_search_index,
    "site_link_history": site.site_link_history,
    "approx_distinct_targets": site.approx_distinct_targets,
    "approx_inlink_quantiles": site.approx_inlink_quantiles,
    "approx_top_targets": site.approx_top_targets,
    # deltas
    "delta_quarantine": deltas.delta_quarantine,
    "delta_merge": deltas.delta_merge,
    "crawl_sync": deltas.crawl_sync,
    "rank_after_deltas": deltas.rank_after_deltas,
    # streams
    "delta_stream_merge": streaming.delta_stream_merge,
    "incremental_rank_stream": streaming.incremental_rank_stream,
    "inlink_stream_totals": streaming.inlink_stream_totals,
    "link_stream_hourly_counts": streaming.link_stream_hourly_counts,
}
