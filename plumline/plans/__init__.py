"""Plans: the jobs of the video warehouse, email mart, social exports and
calendars, written as functions from DataFrames to DataFrames."""


def sql_statements() -> dict[str, str]:
    """DuckDB SQL stating what some queries return, over the landed tables as views.

    Used by the tests to check the Spark plans against an independent
    formulation; keyed by query name.
    """
    from plumline.plans import refetch, social
    return {**social.STATED_SQL, "report_refetch_list": refetch.REPORT_REFETCH_LIST_SQL}
