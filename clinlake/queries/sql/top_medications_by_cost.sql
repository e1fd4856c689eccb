SELECT row_number() OVER (ORDER BY round(total_cost, 2) DESC, medication_description NULLS LAST)::INT AS position, *
FROM (
    SELECT medication_description, count(*) AS prescription_count, avg(m.total_cost) AS avg_cost,
    sum(m.total_cost) AS total_cost
    FROM fct_medications m GROUP BY ALL
)
QUALIFY position <= 20
