SELECT url, count(*) AS count FROM (${requests_with_url}) GROUP BY ALL
