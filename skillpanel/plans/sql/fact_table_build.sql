SELECT posting_id, ym, t, soc6, soc4, soc2, occ_type, naics3, naics2, employer, fips,
    skill, skill_cluster, skill_family, s_n, sc_n, scf_n
FROM ads JOIN skill_rows USING (ym, posting_id) JOIN breadths USING (ym, posting_id)
