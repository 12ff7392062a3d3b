"""DuckDB SQL that states what the store queries return, used to test them.

Each query module keeps its reference SQL next to its code; this module holds
the pieces they share: the typed case table written as SQL over the exported
store, with the same exact time patterns as ``parse_wallclock``.
"""

from __future__ import annotations


def parse_time_sql(col: str) -> str:
    """DuckDB expression parsing one stored time text exactly, null otherwise."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M') "
        f"THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M') "
        f"THEN try_strptime({col}, '%Y/%m/%d %I:%M:%S %p') "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S.%g') END"
    )


TYPED_CASES_SELECT = f"""
SELECT case_id,
       {parse_time_sql('opened')} AS opened,
       {parse_time_sql('closed')} AS closed,
       {parse_time_sql('updated')} AS updated,
       status, status_notes, responsible_agency, category, request_type, request_details,
       address, street, supervisor_district, neighborhood, analysis_neighborhood,
       police_district, latitude, longitude, point, point_geom, source,
       {parse_time_sql('data_as_of')} AS data_as_of,
       {parse_time_sql('data_loaded_at')} AS data_loaded_at,
       media_url, bos_2012
FROM service_requests
"""

# Common table expression naming the typed cases ``typed``.
WITH_TYPED = f"WITH typed AS ({TYPED_CASES_SELECT})\n"


def half_up_ratio_sql(total: str, count: str) -> str:
    """Half-up rounding of an integer ratio to one decimal, as the reports use it."""
    return (
        f"CASE WHEN {count} > 0 THEN sign({total}) * ((20 * abs({total}) + {count}) "
        f"// (2 * {count}))::DOUBLE / 10 END"
    )
