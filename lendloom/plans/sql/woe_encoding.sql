-- uses: information_value
SELECT id, feature, bin_label, coalesce(woe, 0) AS woe
FROM binned_values LEFT JOIN woe_table USING (feature, bin_label)
WHERE feature IN (SELECT feature FROM information_value WHERE selected)
