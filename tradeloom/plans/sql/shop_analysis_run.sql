-- uses: headline_figures
SELECT * FROM headline_figures
