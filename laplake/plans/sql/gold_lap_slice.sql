-- needs: silver_to_gold
SELECT * FROM silver_to_gold WHERE lap_num = 9
