-- with: sound_chunks
SELECT departments, count(*) FILTER (NOT later) AS n_before, count(*) FILTER (later) AS n_after
FROM (SELECT departments, false AS later FROM sound_chunks
      UNION ALL
      SELECT if(departments IN ('hr', 'HR '), 'HR', departments), true FROM sound_chunks WHERE departments IS DISTINCT FROM 'Facilities')
GROUP BY departments
