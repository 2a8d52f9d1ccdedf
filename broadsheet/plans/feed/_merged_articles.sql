SELECT *, if(id IN (SELECT id FROM articles), 'updated', 'inserted') AS change FROM current_articles
UNION ALL BY NAME
SELECT *, 'kept' AS change FROM articles WHERE id NOT IN (SELECT id FROM current_articles)
