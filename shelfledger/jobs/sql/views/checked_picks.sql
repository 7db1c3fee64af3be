-- uses: validate_picks
SELECT DISTINCT p.*, v.verdict FROM picks p JOIN validate_picks v USING (seq)
