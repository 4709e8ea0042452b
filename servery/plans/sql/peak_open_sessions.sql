WITH sessions AS (
    SELECT *, session_start::DATE AS session_day
    FROM dim_sessions
    WHERE dim_sessions_id >= 0 AND session_closed > session_start
), instants AS (
    SELECT session_day, session_start AS instant FROM sessions
    UNION SELECT session_day, session_day::TIMESTAMP FROM sessions
), counts AS (
    SELECT i.session_day, instant, count(*) AS open_sessions
    FROM instants i JOIN sessions ON session_start <= instant AND instant < session_closed
    GROUP BY ALL
)
SELECT session_day, started, open_sessions AS peak_open, instant AS peak_at
FROM counts JOIN (SELECT session_day, count(*) AS started FROM sessions GROUP BY ALL) USING (session_day)
QUALIFY row_number() OVER (PARTITION BY session_day ORDER BY open_sessions DESC, instant) = 1
