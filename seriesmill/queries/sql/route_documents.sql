-- uses: posted
SELECT summary_id, if(class = 'generic', 'generic', 'series') AS kind FROM posted WHERE class <> 'invalid'
