-- The long-range and the recent hourly scores with one column per charted keyword.
WITH scores AS (
    SELECT 'alltime' AS feed, * FROM $interest_single_alltime
    UNION ALL
    SELECT * FROM $pairwise_scores WHERE feed = 'hourly' AND ts >= TIMESTAMP '2022-06-26 06:00:00'
)
SELECT *
FROM (SELECT feed, ts, lower(technology) AS keyword, score FROM scores)
PIVOT (
    avg(score) FOR keyword IN (
        '.net' AS kw_dotnet, 'angular' AS kw_angular, 'c#' AS kw_csharp, 'c++' AS kw_cpp, 'docker' AS kw_docker,
        'go' AS kw_go, 'java' AS kw_java, 'javascript' AS kw_javascript, 'node.js' AS kw_nodejs,
        'python' AS kw_python, 'react' AS kw_react, 'spring boot' AS kw_spring_boot, 'sql' AS kw_sql,
        'typescript' AS kw_typescript
    )
)
WHERE list_count(list_value(*COLUMNS('kw_.*'))) > 0
