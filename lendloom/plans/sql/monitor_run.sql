-- uses: monitored_models as model_comparison, monitored_quarters as quarter_drift, gate_checks
SELECT 'score_psi' AS section, vintage AS item, psi AS measure, verdict FROM quarter_drift
UNION ALL SELECT 'characteristic', feature, psi, verdict FROM stability_index WHERE period = 'test'
UNION ALL SELECT 'performance', grp, auc, NULL FROM score_quality WHERE grp LIKE '%Q_'
UNION ALL SELECT 'gate', check_name, challenger_value, if(passed, 'pass', 'fail') FROM gate_checks
UNION ALL SELECT DISTINCT 'decision', 'promotion', NULL, decision FROM gate_checks
